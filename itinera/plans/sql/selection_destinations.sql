SELECT selection_id, country, destination, marketing_priority, forecasted_demand, quality_score, weather_penalty,
       campaign_efficiency
FROM selected_gold
