SELECT country, time_index, period AS month, demand_index, month(period)::INTEGER AS month_num,
       year(period)::INTEGER AS year, lag_1, coalesce(lag_3, lag_1) AS lag_3, rolling_mean_3 AS ma_3, country_code,
       CASE WHEN period >= max(period) OVER () - INTERVAL 5 MONTH THEN 'test' ELSE 'train' END AS split
FROM (SELECT *, (dense_rank() OVER (ORDER BY country) - 1)::INTEGER AS country_code FROM demand_windows)
WHERE time_index > 0
