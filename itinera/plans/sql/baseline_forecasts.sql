SELECT country, time_index, period, target_next_period AS actual, demand_index AS baseline_persistence,
       rolling_mean_3 AS baseline_moving_average
FROM split_rows
WHERE split = 'test'
