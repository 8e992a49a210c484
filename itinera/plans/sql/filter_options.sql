SELECT country, row_number() OVER (ORDER BY country)::INTEGER AS list_position,
       country IN (SELECT country FROM recommendations) AS has_recommendation,
       country IN (SELECT country FROM baseline_forecasts) AS has_forecast,
       (SELECT test_start FROM holdout_split) AS first_period, (SELECT test_end FROM holdout_split) AS last_period
FROM (SELECT DISTINCT country FROM gold_table WHERE country IS NOT NULL)
