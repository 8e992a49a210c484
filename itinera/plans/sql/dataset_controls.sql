SELECT dataset, column_count, missing_rate, 1 - missing_rate AS completeness, 100 * completeness AS quality_score,
       duplicates_after / rows_after AS duplicates_rate,
       CASE WHEN quality_score >= 90 THEN 'Pass' ELSE 'Review' END AS status,
       printf('%.1f%%', round_even(round(1000 * missing_rate, 10), 0) / 10) AS missing_label,
       printf('%.1f%%', round_even(round(1000 * duplicates_rate, 10), 0) / 10) AS duplicates_label,
       printf('%.0f%%', round_even(round(quality_score, 10), 0)) AS score_label
FROM (
    SELECT dataset, count(*)::INTEGER AS column_count, avg(missing_rate) AS missing_rate FROM quality_summary
    GROUP BY dataset
) JOIN processed_layer USING (dataset)
