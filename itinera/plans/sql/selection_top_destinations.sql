SELECT selection_id,
       row_number() OVER (
           PARTITION BY selection_id ORDER BY marketing_priority DESC, forecasted_demand DESC, country, destination
       )::INTEGER AS overall_rank,
       country, destination, marketing_priority, forecasted_demand, weather_penalty, campaign_efficiency,
       CASE WHEN weather_penalty < 0.25 THEN 'green' WHEN weather_penalty < 0.65 THEN 'orange' ELSE 'red' END
           AS weather_tag
FROM selected_gold
WHERE marketing_priority IS NOT NULL
QUALIFY overall_rank <= 8
