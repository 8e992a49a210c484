WITH planned AS (
    SELECT *, 43750 * count(DISTINCT country) OVER () AS total,
           round_even(total * budget_weight / 100, 0) * 100 AS planned_budget
    FROM recommendations
)
SELECT country, destination, row_number() OVER funding AS plan_position, marketing_priority, planned_budget,
       CASE WHEN planned_budget IS NOT NULL THEN sum(planned_budget) OVER funding END AS running_budget,
       coalesce(running_budget <= total, false) AS within_ceiling
FROM planned
WINDOW funding AS (ORDER BY marketing_priority DESC, forecasted_demand DESC, country, destination)
