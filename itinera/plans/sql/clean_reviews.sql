SELECT k.country, k.destination, lower(s.tidy) AS sentiment, CASE WHEN isfinite(score) THEN score END AS score,
       destination_original
FROM reviews r
JOIN resolved_keys k
    ON raw_country IS NOT DISTINCT FROM r.country AND raw_destination IS NOT DISTINCT FROM r.destination
LEFT JOIN text_forms s ON s.raw = r.sentiment
