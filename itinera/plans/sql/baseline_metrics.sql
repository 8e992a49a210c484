SELECT model, count(*) AS n_pairs, avg(abs(error)) AS mae, sqrt(avg(error ^ 2)) AS rmse,
       coalesce(100 * avg(abs(error / actual)) FILTER (actual <> 0), 0) AS mape,
       CASE WHEN count(*) = 1 THEN NULL
            WHEN min(actual) = max(actual) THEN (max(abs(error)) = 0)::DOUBLE
            ELSE 1 - sum(error ^ 2) / (count(*) * var_pop(actual)) END AS r2,
       'OK' AS status
FROM (
    SELECT unnest(['Baseline Persistence', 'Baseline Moving Average']) AS model, actual,
           actual - unnest([baseline_persistence, baseline_moving_average]) AS error
    FROM baseline_forecasts
)
GROUP BY model
