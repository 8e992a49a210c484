-- The raw key of every row that names a destination.
SELECT 'destinations' AS dataset, country, destination FROM destinations
UNION ALL SELECT 'reviews', country, destination FROM reviews
UNION ALL SELECT 'external', country, destination FROM external_factors
UNION ALL SELECT 'campaigns', country, destination FROM campaigns
