-- Every data cell of the five raw datasets as text; NaN counts as null.
SELECT 'destinations' AS dataset, column_name, 'string' AS dtype, value
FROM destinations
UNPIVOT INCLUDE NULLS (value FOR column_name IN (country, destination, attractiveness, cost, rating, visitors))
UNION ALL
SELECT 'market', column_name, 'string', value
FROM market_signals UNPIVOT INCLUDE NULLS (value FOR column_name IN (country, month, demand_index))
UNION ALL
SELECT 'reviews', column_name, 'string', value
FROM reviews UNPIVOT INCLUDE NULLS (value FOR column_name IN (country, destination, sentiment))
UNION ALL
SELECT 'reviews', 'score', 'double', CASE WHEN NOT isnan(score) THEN (score + 0.0)::VARCHAR END FROM reviews
UNION ALL
SELECT 'external', column_name, 'string', value
FROM external_factors UNPIVOT INCLUDE NULLS (value FOR column_name IN (country, destination, flight_price, weather))
UNION ALL
SELECT 'campaigns', column_name, 'string', value
FROM campaigns UNPIVOT INCLUDE NULLS (value FOR column_name IN (country, destination, campaign_budget, status))
UNION ALL
SELECT 'campaigns', 'conversion_rate', 'double',
       CASE WHEN NOT isnan(conversion_rate) THEN (conversion_rate + 0.0)::VARCHAR END
FROM campaigns
UNION ALL
SELECT 'campaigns', 'roi', 'bigint', roi::VARCHAR FROM campaigns
