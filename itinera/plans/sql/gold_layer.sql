SELECT count(*) AS row_count, 29 AS column_count, 29 * count(*) - sum(filled)::BIGINT AS missing_cells,
       count(DISTINCT country) AS unique_countries, count(DISTINCT destination) AS unique_destinations
FROM (SELECT country, destination, list_count([unpack(COLUMNS(*)::VARCHAR)]) AS filled FROM gold_table)
