-- Each selection with every gold row that passes its filters.
SELECT selection_id, max_budget, g.*
FROM (SELECT *, unnest(list_distinct(countries)) AS country FROM dashboard_selections) JOIN gold_table g USING (country)
WHERE (
    len(weather_bands) = 0
    OR list_contains(weather_bands, 'Favorable') AND weather_penalty >= 0 AND weather_penalty < 0.24
    OR list_contains(weather_bands, 'Moderate') AND weather_penalty >= 0.24 AND weather_penalty < 0.65
    OR list_contains(weather_bands, 'Risky') AND weather_penalty >= 0.65 AND weather_penalty < 1
) AND CASE category
    WHEN 'Premium' THEN round(quality_score, 9) >= 0.75
    WHEN 'High ROI' THEN campaign_efficiency >= (SELECT median(campaign_efficiency) FROM gold_table)
    WHEN 'Weather safe' THEN weather_penalty < 0.65
    ELSE true
END
