WITH lines AS (
    SELECT country,
           CASE WHEN min(market_signal) = max(market_signal) THEN 0
                ELSE regr_slope(target_next_period, market_signal) END AS slope,
           avg(target_next_period) - slope * avg(market_signal) AS intercept
    FROM split_rows WHERE split = 'train' GROUP BY country HAVING count(*) >= 8
)
SELECT country, time_index, period, target_next_period AS actual, slope, intercept,
       intercept + slope * market_signal AS prediction
FROM split_rows LEFT JOIN lines USING (country)
WHERE split = 'test'
