SELECT column_name, q1, median, q3,
       min(x) FILTER (NOT below AND NOT above) AS lower_whisker,
       max(x) FILTER (NOT below AND NOT above) AS upper_whisker,
       count(*) FILTER (below) AS low_outliers, count(*) FILTER (above) AS high_outliers
FROM (
    SELECT *, x < q1 - 1.5 * (q3 - q1) - 1e-9 AS below, x > q3 + 1.5 * (q3 - q1) + 1e-9 AS above
    FROM figure_cells JOIN destination_describe USING (column_name)
)
GROUP BY ALL
