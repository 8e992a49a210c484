SELECT selection_id, country,
       coalesce(sum(forecasted_demand), 0) AS forecasted_demand, avg(demand_growth) AS demand_growth,
       avg(marketing_priority) AS recommendation_score, count(DISTINCT destination) AS destination_count,
       CASE WHEN round(avg(demand_growth), 9) > 0.03 THEN 'Increasing'
            WHEN round(avg(demand_growth), 9) < -0.03 THEN 'Decreasing' ELSE 'Stable' END AS growth_status
FROM selected_gold
GROUP BY selection_id, country
