-- Every raw master row with its four figures as numbers.
SELECT row_seq, d.country, d.destination,
       a.number AS attractiveness, c.number AS cost, r.number AS rating, v.number AS visitors
FROM destinations d
LEFT JOIN text_forms a ON a.raw = d.attractiveness
LEFT JOIN text_forms c ON c.raw = d.cost
LEFT JOIN text_forms r ON r.raw = d.rating
LEFT JOIN text_forms v ON v.raw = d.visitors
