-- The gold rows that the dashboard shows before any filter is touched.
SELECT * FROM gold_table WHERE country IS NOT NULL AND weather_penalty < 0.65
