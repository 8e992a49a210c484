WITH audit_keys AS (
    SELECT DISTINCT dataset, coalesce(c.audit_country, 'Nan') AS country, coalesce(d.audit_destination, 'nan') AS place
    FROM raw_keys k LEFT JOIN text_forms c ON c.raw = k.country LEFT JOIN text_forms d ON d.raw = k.destination
)
SELECT feed.dataset, count(*) AS source_keys, count(master.dataset) AS matched_destination_keys,
       count(master.dataset) / count(*) AS coverage_rate
FROM audit_keys feed LEFT JOIN (SELECT * FROM audit_keys WHERE dataset = 'destinations') master USING (country, place)
WHERE feed.dataset <> 'destinations'
GROUP BY ALL
