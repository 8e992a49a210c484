WITH RECURSIVE changes AS (
    SELECT country, time_index, target_next_period AS y, y - lag(target_next_period) OVER series AS d,
           lag(target_next_period) OVER series - lag(target_next_period, 2) OVER series AS previous
    FROM split_rows WHERE split = 'train'
    WINDOW series AS (PARTITION BY country ORDER BY time_index)
), fits AS (
    SELECT country, max(previous) - min(previous) >= 1e-9 AND round(abs(regr_slope(d, previous)), 12) < 1 AS settles,
           CASE WHEN settles THEN regr_slope(d, previous) ELSE 0 END AS phi,
           CASE WHEN settles THEN regr_intercept(d, previous) ELSE avg(d) END AS c,
           arg_max(y, time_index) AS last_y, arg_max(d, time_index) AS last_d
    FROM changes GROUP BY country HAVING count(*) >= 8
), held_out AS (
    SELECT country, time_index, period, row_number() OVER (PARTITION BY country ORDER BY time_index)::INTEGER AS step,
           target_next_period AS actual
    FROM split_rows WHERE split = 'test'
), path AS (
    SELECT country, phi, c, 0 AS step, last_d AS d, last_y AS y FROM fits
    UNION ALL
    SELECT country, phi, c, step + 1, c + phi * d, y + (c + phi * d) FROM path
    WHERE step < (SELECT max(step) FROM held_out)
)
SELECT held_out.*, y AS prediction FROM held_out LEFT JOIN path USING (country, step)
