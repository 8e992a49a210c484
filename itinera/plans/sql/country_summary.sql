SELECT country, coalesce(sum(forecasted_demand), 0) AS forecasted_demand, avg(demand_growth) AS demand_growth,
       avg(marketing_priority) AS recommendation_score, count(DISTINCT destination) AS destination_count,
       CASE WHEN round(avg(demand_growth), 9) > 0.03 THEN 'Increasing'
            WHEN round(avg(demand_growth), 9) < -0.03 THEN 'Decreasing' ELSE 'Stable' END AS growth_status,
       CASE WHEN row_number() OVER by_size <= 10 THEN row_number() OVER by_size END::INTEGER AS top_rank
FROM default_view
GROUP BY country
WINDOW by_size AS (ORDER BY coalesce(sum(forecasted_demand), 0) DESC, country)
