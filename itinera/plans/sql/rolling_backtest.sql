SELECT period, horizon, model, count(*) AS n_pairs, avg(abs(error)) AS mae, sqrt(avg(error ^ 2)) AS rmse,
       coalesce(100 * avg(abs(error / actual)) FILTER (actual <> 0), 0) AS mape
FROM (
    SELECT origin.period, later.time_index - origin.time_index AS horizon, later.demand_index AS actual,
           unnest(['Baseline Persistence', 'Baseline Moving Average']) AS model,
           later.demand_index - unnest([origin.demand_index, origin.rolling_mean_3]) AS error
    FROM demand_windows origin
    JOIN demand_windows later ON later.country = origin.country AND later.time_index - origin.time_index IN (1, 2, 3)
)
WHERE error IS NOT NULL
GROUP BY period, horizon, model
