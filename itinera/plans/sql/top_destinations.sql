SELECT row_number() OVER (ORDER BY marketing_priority DESC, forecasted_demand DESC, country, destination)::INTEGER
           AS overall_rank,
       country, destination, marketing_priority, forecasted_demand, weather_penalty, campaign_efficiency,
       CASE WHEN weather_penalty < 0.25 THEN 'green' ELSE 'orange' END AS weather_tag
FROM default_view
WHERE marketing_priority IS NOT NULL
QUALIFY overall_rank <= 8
