SELECT
    d.* EXCLUDE (row_seq),
    coalesce(r.review_count, 0) AS review_count,
    coalesce(r.avg_review_score, d.rating) AS avg_review_score,
    coalesce(r.sentiment_score, 0) AS sentiment_score,
    coalesce(e.flight_cost_level, 2) AS flight_cost_level,
    coalesce(e.weather_penalty, 0.25) AS weather_penalty,
    coalesce(e.bad_weather_share, 0) AS bad_weather_share,
    coalesce(c.historical_budget, 0) AS historical_budget,
    coalesce(c.avg_conversion_rate, 0) AS avg_conversion_rate,
    coalesce(c.avg_roi, 0) AS avg_roi,
    coalesce(c.campaign_efficiency, 0) AS campaign_efficiency,
    coalesce(c.campaign_quality_alerts, 0) AS campaign_quality_alerts,
    coalesce(m.demand_index, median(m.demand_index) OVER ()) AS demand_index,
    coalesce(m.demand_lag_1, median(m.demand_lag_1) OVER ()) AS demand_lag_1,
    coalesce(m.demand_ma_3, median(m.demand_ma_3) OVER ()) AS demand_ma_3,
    coalesce(m.demand_growth, 0) AS demand_growth
FROM clean_destinations d
LEFT JOIN review_aggregates r
    ON r.country IS NOT DISTINCT FROM d.country AND r.destination IS NOT DISTINCT FROM d.destination
LEFT JOIN external_aggregates e
    ON e.country IS NOT DISTINCT FROM d.country AND e.destination IS NOT DISTINCT FROM d.destination
LEFT JOIN campaign_aggregates c
    ON c.country IS NOT DISTINCT FROM d.country AND c.destination IS NOT DISTINCT FROM d.destination
LEFT JOIN market_trend m ON m.country = d.country
