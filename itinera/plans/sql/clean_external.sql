SELECT k.country, k.destination, lower(f.tidy) AS flight_price, lower(w.tidy) AS weather, destination_original
FROM external_factors r
JOIN resolved_keys k
    ON raw_country IS NOT DISTINCT FROM r.country AND raw_destination IS NOT DISTINCT FROM r.destination
LEFT JOIN text_forms f ON f.raw = r.flight_price
LEFT JOIN text_forms w ON w.raw = r.weather
