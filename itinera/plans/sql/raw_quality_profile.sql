SELECT dataset, column_name, dtype, count(*) AS row_count, count(*) - count(value) AS missing,
       missing / count(*) AS missing_rate, count(DISTINCT value) AS unique_values
FROM raw_cells
GROUP BY dataset, column_name, dtype
