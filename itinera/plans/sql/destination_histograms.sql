WITH counted AS (
    SELECT column_name,
           CASE WHEN min_value = max_value THEN 0
                ELSE least(floor((20 * (x - min_value)) / (max_value - min_value)), 19) END AS bin,
           count(*) AS n
    FROM figure_cells JOIN destination_describe USING (column_name)
    WHERE x IS NOT NULL
    GROUP BY ALL
), bins AS (
    SELECT column_name, min_value, max_value, unnest(range(CASE WHEN min_value = max_value THEN 1 ELSE 20 END)) AS bin
    FROM destination_describe
    WHERE value_count > 0
)
SELECT column_name, bin::INTEGER AS bin, min_value + bin * (max_value - min_value) / 20 AS lower_edge,
       min_value + (bin + 1) * (max_value - min_value) / 20 AS upper_edge, coalesce(n, 0) AS value_count
FROM bins LEFT JOIN counted USING (column_name, bin)
