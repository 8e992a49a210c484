WITH cells AS (
    SELECT country, position, split, name, x::DOUBLE AS x
    FROM (SELECT * EXCLUDE (period, demand_index, target_next_period), time_index AS position FROM split_rows)
    UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (country, position, split))))
), learned AS (
    SELECT name, avg(x) AS mean, CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS sd
    FROM cells WHERE split = 'train' GROUP BY name
), slots AS (
    SELECT country, (row_number() OVER (ORDER BY country) - 1)::INTEGER AS country_slot
    FROM split_rows WHERE split = 'train' GROUP BY country
)
SELECT * FROM (
    SELECT country, position AS time_index, split, country_slot, 'z_' || name AS name, (x - mean) / sd AS z
    FROM cells JOIN learned USING (name) LEFT JOIN slots USING (country)
) PIVOT (max(z) FOR name IN (
    'z_visitors', 'z_attractiveness', 'z_cost', 'z_rating', 'z_sentiment_score', 'z_weather_score',
    'z_campaign_budget', 'z_marketing_priority', 'z_market_signal', 'z_lag_1', 'z_lag_2', 'z_lag_3', 'z_lag_7',
    'z_lag_14', 'z_lag_30', 'z_rolling_mean_3', 'z_rolling_mean_7', 'z_rolling_mean_14', 'z_rolling_mean_30',
    'z_rolling_std_7', 'z_rolling_std_30', 'z_rolling_min_30', 'z_rolling_max_30', 'z_month', 'z_month_num',
    'z_quarter', 'z_year', 'z_time_index'
))
