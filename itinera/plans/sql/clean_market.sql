SELECT row_seq, c.country, m.day AS month, d.number AS demand_index
FROM market_signals r
JOIN text_forms c ON c.raw = r.country
JOIN text_forms m ON m.raw = r.month
JOIN text_forms d ON d.raw = r.demand_index
WHERE c.country IS NOT NULL AND m.day IS NOT NULL AND d.number IS NOT NULL
