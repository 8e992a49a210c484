SELECT country, destination, coalesce(sum(campaign_budget), 0) AS historical_budget,
       avg(conversion_rate) AS avg_conversion_rate, avg(roi) AS avg_roi,
       avg(roi / campaign_budget) FILTER (campaign_budget > 0) AS campaign_efficiency,
       count(*) FILTER (campaign_contradiction) AS campaign_quality_alerts
FROM clean_campaigns
GROUP BY ALL
