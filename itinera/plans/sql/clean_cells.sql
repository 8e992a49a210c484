-- Every data cell of the five clean datasets as text.
WITH cells AS (
    SELECT 'destinations' AS dataset, *
    FROM (SELECT COLUMNS(* EXCLUDE (row_seq))::VARCHAR FROM clean_destinations)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'market' AS dataset, *
    FROM (SELECT COLUMNS(* EXCLUDE (row_seq))::VARCHAR FROM clean_market)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'reviews' AS dataset, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_reviews)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'external' AS dataset, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_external)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'campaigns' AS dataset, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_campaigns)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT dataset, column_name,
       CASE WHEN column_name IN ('attractiveness', 'cost', 'rating', 'visitors', 'demand_index', 'score',
                                 'campaign_budget', 'conversion_rate') THEN 'double'
            WHEN column_name = 'month' THEN 'date'
            WHEN column_name = 'roi' THEN 'bigint'
            WHEN column_name = 'campaign_contradiction' THEN 'boolean'
            ELSE 'string' END AS dtype,
       CASE WHEN dtype = 'double' AND text = '-0.0' THEN '0.0' ELSE text END AS value
FROM cells
