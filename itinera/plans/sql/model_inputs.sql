WITH train AS (
    SELECT * EXCLUDE (period, demand_index, target_next_period, split) FROM split_rows WHERE split = 'train'
), learned AS (
    SELECT feature, median(x) AS middle, avg(x) AS mean, CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS sd
    FROM train UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (country)))) GROUP BY feature
), slots AS (
    SELECT country AS known, 27 + row_number() OVER (ORDER BY country) AS position, count(*) AS size
    FROM train GROUP BY country
), inputs AS (
    SELECT *, time_index AS row_index FROM new_rows
), entries AS (
    SELECT country, row_index, list_position([
        'visitors', 'attractiveness', 'cost', 'rating', 'sentiment_score', 'weather_score', 'campaign_budget',
        'marketing_priority', 'market_signal', 'lag_1', 'lag_2', 'lag_3', 'lag_7', 'lag_14', 'lag_30', 'rolling_mean_3',
        'rolling_mean_7', 'rolling_mean_14', 'rolling_mean_30', 'rolling_std_7', 'rolling_std_30', 'rolling_min_30',
        'rolling_max_30', 'month', 'month_num', 'quarter', 'year', 'time_index'
    ], feature) - 1 AS position, feature, (coalesce(x, middle) - mean) / sd AS value
    FROM inputs UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (country, row_index))))
    LEFT JOIN learned USING (feature)
    UNION ALL
    SELECT country, row_index, position, 'country_' || known, 1
    FROM inputs JOIN slots ON known = coalesce(country, (SELECT first(known ORDER BY size DESC, known) FROM slots))
)
SELECT country, row_index AS time_index, position::INTEGER AS position, feature, value,
       (SELECT 28 + count(*) FROM slots)::INTEGER AS vector_size
FROM entries
