SELECT
    country,
    (row_number() OVER series - 1)::INTEGER AS time_index,
    month AS period,
    demand_index,
    lead(demand_index) OVER series AS target_next_period,
    lag(demand_index, 1) OVER series AS lag_1,
    lag(demand_index, 2) OVER series AS lag_2,
    lag(demand_index, 3) OVER series AS lag_3,
    lag(demand_index, 7) OVER series AS lag_7,
    lag(demand_index, 14) OVER series AS lag_14,
    lag(demand_index, 30) OVER series AS lag_30,
    avg(demand_index) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean_3,
    avg(demand_index) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_mean_7,
    avg(demand_index) OVER (series ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS rolling_mean_14,
    avg(demand_index) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_mean_30,
    stddev_samp(demand_index) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_std_7,
    stddev_samp(demand_index) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_std_30,
    min(demand_index) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_min_30,
    max(demand_index) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_max_30
FROM clean_market
WINDOW series AS (PARTITION BY country ORDER BY month, row_seq)
