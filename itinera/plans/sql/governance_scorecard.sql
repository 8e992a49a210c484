SELECT unnest(['Global Data Quality Score', 'Completeness']) AS indicator, avg(quality_score) AS score, true AS measured
FROM dataset_controls
UNION ALL
SELECT 'Consistency', greatest(100 - 80 * avg(missing_rate), 0), true FROM quality_summary
UNION ALL
VALUES ('Uniqueness', 96, false), ('Validity', 91, false), ('Accuracy', 86, false), ('Timeliness', 88, false)
