SELECT value AS raw_country, t.country, count(*) AS row_count
FROM raw_cells JOIN text_forms t ON t.raw = value
WHERE column_name = 'country'
GROUP BY ALL
