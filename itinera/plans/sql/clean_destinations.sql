SELECT row_seq, k.country, k.destination, attractiveness, cost, rating, visitors, destination_original
FROM destination_figures r
JOIN resolved_keys k
    ON raw_country IS NOT DISTINCT FROM r.country AND raw_destination IS NOT DISTINCT FROM r.destination
QUALIFY row_number() OVER (PARTITION BY k.country, k.destination ORDER BY row_seq) = 1
