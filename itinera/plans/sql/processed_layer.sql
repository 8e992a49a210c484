WITH distinct_rows (dataset, n) AS (
    SELECT 'destinations', count(*) FROM (SELECT DISTINCT * EXCLUDE (row_seq) FROM clean_destinations)
    UNION ALL SELECT 'market', count(*) FROM (SELECT DISTINCT * EXCLUDE (row_seq) FROM clean_market)
    UNION ALL SELECT 'reviews', count(*) FROM (SELECT DISTINCT * FROM clean_reviews)
    UNION ALL SELECT 'external', count(*) FROM (SELECT DISTINCT * FROM clean_external)
    UNION ALL SELECT 'campaigns', count(*) FROM (SELECT DISTINCT * FROM clean_campaigns)
)
SELECT dataset, raw.row_count AS rows_before, clean.row_count AS rows_after, raw.duplicate_rows AS duplicates_before,
       clean.row_count - n AS duplicates_after, raw.missing_cells AS missing_before,
       sum(clean.missing)::BIGINT AS missing_after
FROM raw_source_audit raw JOIN quality_summary clean USING (dataset) JOIN distinct_rows USING (dataset)
GROUP BY ALL
