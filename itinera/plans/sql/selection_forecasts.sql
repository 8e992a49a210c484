SELECT selection_id, f.*
FROM (SELECT *, unnest(list_distinct(countries)) AS country FROM dashboard_selections)
JOIN baseline_forecasts f USING (country)
WHERE period_start IS NULL OR period_end IS NULL OR period BETWEEN period_start AND period_end
