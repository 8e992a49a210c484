SELECT country, destination_original, destination, mapped, sum(row_count)::BIGINT AS row_count
FROM resolved_keys
GROUP BY ALL
