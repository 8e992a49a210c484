SELECT *, row_number() OVER (ORDER BY row_count DESC, label)::INTEGER AS label_rank
FROM (
    SELECT coalesce(value, 'nan') AS label, count(*) AS row_count FROM raw_cells WHERE column_name = 'country'
    GROUP BY ALL
)
QUALIFY label_rank <= 25
