WITH figures AS (
    SELECT count(*) AS destination_count, coalesce(sum(forecasted_demand), 0) AS forecasted_demand,
           avg(marketing_priority) AS average_score,
           (SELECT coalesce(sum(planned_budget), 0) FROM budget_plan WHERE within_ceiling) AS marketing_budget
    FROM default_view
), labelled AS (
    SELECT *, [
        CASE WHEN abs(x) >= 1e9 THEN printf('%.2f B', round_even(x / 1e7, 0) / 100)
             WHEN abs(x) >= 1e6 THEN printf('%.2f M', round_even(x / 1e4, 0) / 100)
             WHEN abs(x) >= 1e3 THEN printf('%.1f K', round_even(x / 1e2, 0) / 10)
             ELSE format('{:,}', round_even(x, 0)::BIGINT) END
        FOR x IN [destination_count, forecasted_demand, marketing_budget]
    ] AS labels
    FROM figures
)
SELECT * EXCLUDE (labels), labels[1] AS destination_label, labels[2] AS demand_label,
       coalesce(printf('%.0f%%', round_even(round(100 * average_score, 10), 0)), 'n/a') AS score_label,
       labels[3] || ' EUR' AS budget_label
FROM labelled
