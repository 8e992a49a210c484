SELECT
    dataset,
    column_name,
    count(*) - count(tidy) AS blank_count,
    CASE column_name WHEN 'month' THEN count(day) WHEN 'campaign_budget' THEN count(amount) ELSE count(number) END
        AS parsed_count,
    count(tidy) - parsed_count AS rejected_count
FROM raw_cells LEFT JOIN text_forms ON raw = value
WHERE column_name IN ('attractiveness', 'cost', 'rating', 'visitors', 'month', 'demand_index', 'campaign_budget')
GROUP BY dataset, column_name
