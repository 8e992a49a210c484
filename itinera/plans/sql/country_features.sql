SELECT country, coalesce(sum(visitors), 0) AS visitors, avg(attractiveness) AS attractiveness, avg(cost) AS cost,
       avg(rating) AS rating, avg(sentiment_score) AS sentiment_score, avg(weather_penalty) AS weather_score,
       coalesce(sum(historical_budget), 0) AS campaign_budget, avg(marketing_priority) AS marketing_priority
FROM gold_table
WHERE country IS NOT NULL
GROUP BY country
