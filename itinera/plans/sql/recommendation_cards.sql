WITH cards AS (
    SELECT 'overall' AS scope, '' AS list, * FROM budget_plan WHERE plan_position <= 5
    UNION ALL
    SELECT 'country', country, * FROM budget_plan
)
SELECT scope, c.country, c.destination, row_number() OVER (same_list ORDER BY plan_position)::INTEGER AS card_position,
       c.marketing_priority, planned_budget,
       CASE WHEN weather_penalty < 0.25 THEN 'favorable' ELSE 'moderate' END AS weather_label,
       CASE WHEN sentiment_score > 0 THEN 'positive' ELSE 'balanced' END AS sentiment_label,
       (count(*) OVER same_list)::INTEGER AS list_size, coalesce(sum(planned_budget) OVER same_list, 0) AS list_budget,
       avg(c.marketing_priority) OVER same_list AS list_score
FROM cards c JOIN gold_table g ON g.country = c.country AND g.destination IS NOT DISTINCT FROM c.destination
WINDOW same_list AS (PARTITION BY scope, list)
