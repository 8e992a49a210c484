-- The rows from the hold-out on, with or without a target, and their numeric features in order with the gaps open.
SELECT country, visitors, attractiveness, cost, rating, sentiment_score, weather_score, campaign_budget,
       marketing_priority, demand_index AS market_signal, COLUMNS('^(lag|rolling)_'), month(period) AS month,
       month(period) AS month_num, quarter(period) AS quarter, year(period) AS year, time_index
FROM demand_windows LEFT JOIN country_features USING (country)
WHERE period >= (SELECT min(period) FROM split_rows WHERE split = 'test')
