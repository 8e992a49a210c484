WITH distinct_rows AS (
    SELECT 'destinations' AS dataset, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (row_seq) FROM destinations)
    UNION ALL SELECT 'market', count(*) FROM (SELECT DISTINCT * EXCLUDE (row_seq) FROM market_signals)
    UNION ALL SELECT 'reviews', count(*)
    FROM (SELECT DISTINCT * REPLACE (if(isnan(score), NULL, score) AS score) FROM reviews)
    UNION ALL SELECT 'external', count(*) FROM (SELECT DISTINCT * FROM external_factors)
    UNION ALL SELECT 'campaigns', count(*)
    FROM (
        SELECT DISTINCT * REPLACE (if(isnan(conversion_rate), NULL, conversion_rate) AS conversion_rate) FROM campaigns
    )
)
SELECT dataset, row_count, count(*)::INTEGER AS column_count, row_count - n AS duplicate_rows,
       sum(missing)::BIGINT AS missing_cells
FROM raw_quality_profile JOIN distinct_rows USING (dataset)
GROUP BY dataset, row_count, n
