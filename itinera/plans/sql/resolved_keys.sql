-- Every distinct raw key with the governed key that it stands for.
SELECT k.country AS raw_country, k.destination AS raw_destination, c.country, d.code AS destination_original,
       coalesce(n.name, d.code) AS destination, n.name IS NOT NULL AS mapped, k.row_count
FROM (SELECT country, destination, count(*) AS row_count FROM raw_keys GROUP BY ALL) k
LEFT JOIN text_forms c ON c.raw = k.country
LEFT JOIN text_forms d ON d.raw = k.destination
LEFT JOIN destination_names n ON n.country = c.country AND n.code = d.code
