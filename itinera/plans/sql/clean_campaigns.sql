SELECT k.country, k.destination, b.amount AS campaign_budget,
       CASE WHEN isfinite(conversion_rate) THEN conversion_rate END AS conversion_rate,
       roi, upper(s.tidy) AS status, destination_original,
       coalesce(CASE upper(s.tidy) WHEN 'SUCCESS' THEN roi <= 0 WHEN 'FAIL' THEN roi > 0 END, false)
           AS campaign_contradiction
FROM campaigns r
JOIN resolved_keys k
    ON raw_country IS NOT DISTINCT FROM r.country AND raw_destination IS NOT DISTINCT FROM r.destination
LEFT JOIN text_forms b ON b.raw = r.campaign_budget
LEFT JOIN text_forms s ON s.raw = r.status
