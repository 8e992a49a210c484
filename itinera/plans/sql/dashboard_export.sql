SELECT 'gold_data' AS export_name, count(*) AS row_count, 29 AS column_count,
       coalesce(sum(marketing_priority), 0) AS priority_sum
FROM default_view
UNION ALL
SELECT 'recommendations', count(*), 13, coalesce(sum(marketing_priority), 0)
FROM (
    SELECT * FROM recommendations
    WHERE allocated_budget IS NOT NULL
    QUALIFY sum(allocated_budget) OVER (ORDER BY marketing_priority DESC, forecasted_demand DESC, country, destination)
        <= 350000
)
