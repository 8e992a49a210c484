SELECT selection_id, p.country, p.destination, p.marketing_priority, planned_budget,
       sum(planned_budget) OVER so_far AS running_budget
FROM selected_gold s JOIN budget_plan p ON p.country = s.country AND p.destination IS NOT DISTINCT FROM s.destination
WHERE planned_budget IS NOT NULL
WINDOW so_far AS (PARTITION BY selection_id ORDER BY plan_position)
QUALIFY sum(planned_budget) OVER so_far <= max_budget
