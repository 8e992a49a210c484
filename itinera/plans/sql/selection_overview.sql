SELECT selection_id, coalesce(shown.n, 0) AS destination_count, coalesce(shown.countries, 0) AS country_count,
       coalesce(demand, 0) AS forecasted_demand, average_score, coalesce(funded.n, 0) AS recommendation_count,
       coalesce(budget, 0) AS marketing_budget
FROM dashboard_selections
LEFT JOIN (
    SELECT selection_id, count(*) AS n, count(DISTINCT country) AS countries, sum(forecasted_demand) AS demand,
           avg(marketing_priority) AS average_score
    FROM selection_destinations GROUP BY selection_id
) shown USING (selection_id)
LEFT JOIN (
    SELECT selection_id, count(*) AS n, sum(planned_budget) AS budget FROM selection_recommendations
    GROUP BY selection_id
) funded USING (selection_id)
