SELECT country, period AS month, demand_index, lag_1 AS demand_lag_1, rolling_mean_3 AS demand_ma_3,
       (demand_index - lag_1) / nullif(lag_1, 0) AS demand_growth
FROM demand_windows
WHERE target_next_period IS NULL
