SELECT dataset, column_name, count(DISTINCT value) AS unique_values,
       coalesce(list(DISTINCT value ORDER BY value) FILTER (value IS NOT NULL), [])[:8] AS examples
FROM raw_cells
WHERE dtype = 'string'
GROUP BY dataset, column_name
