WITH scoring AS (
    SELECT * FROM gold_cells
    WHERE column_name IN (
        'forecasted_demand', 'quality_score', 'sentiment_score', 'weather_penalty', 'campaign_efficiency',
        'marketing_priority'
    )
)
SELECT a.column_name AS column_x, b.column_name AS column_y, count(a.x + b.x) AS n_pairs,
       nullif(corr(a.x, b.x), 'nan') AS correlation
FROM scoring a JOIN scoring b USING (id)
GROUP BY ALL
