WITH numbered AS (
    SELECT period, country, row_number() OVER (ORDER BY period, country, time_index) - 1 AS number,
           count(*) OVER () AS n
    FROM modeling_dataset
), sides AS (
    SELECT *, CASE WHEN number < n - (6 - fold) * (n // 6) THEN 'train'
                   WHEN number < n - (5 - fold) * (n // 6) THEN 'test' END AS split
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM numbered)
)
SELECT fold,
       min(period) FILTER (split = 'train') AS train_start, max(period) FILTER (split = 'train') AS train_end,
       min(period) FILTER (split = 'test') AS test_start, max(period) FILTER (split = 'test') AS test_end,
       count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows,
       arg_min(country, number) FILTER (split = 'test') AS first_test_country
FROM sides
GROUP BY fold
