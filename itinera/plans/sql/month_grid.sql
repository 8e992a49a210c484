WITH observed_months AS (
    SELECT *, date_trunc('month', period)::DATE AS first_day FROM split_rows
    QUALIFY row_number() OVER (PARTITION BY country, split, first_day ORDER BY time_index DESC) = 1
), calendar AS (
    SELECT country, split, unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH))::DATE AS period
    FROM observed_months
    GROUP BY country, split
)
SELECT c.country, c.split, c.period, c.period = first_day AS observed,
       CASE WHEN observed THEN target_next_period END AS target_next_period,
       market_signal, attractiveness, cost, rating, sentiment_score, weather_score, campaign_budget
FROM calendar c ASOF JOIN observed_months o ON c.country = o.country AND c.split = o.split AND c.period >= o.first_day
