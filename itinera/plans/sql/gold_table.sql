WITH derived AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, attractiveness / nullif(cost, 0) AS ratio,
           visitors * (1 + least(greatest(demand_growth, -0.25), 0.35)) * (1 - 0.2 * weather_penalty) AS demand
    FROM gold_signals
), scaled_cells AS (
    SELECT id, name, min(x) OVER (PARTITION BY name) AS low, max(x) OVER (PARTITION BY name) AS high,
           CASE WHEN low < high THEN (x - low) / (high - low) ELSE 0.5 END AS scaled
    FROM derived UNPIVOT INCLUDE NULLS (x FOR name IN (
        rating, avg_review_score, attractiveness, visitors, demand_index, review_count, demand, ratio,
        campaign_efficiency
    ))
), scored AS (
    SELECT *,
           0.55 * m['rating'] + 0.45 * m['avg_review_score'] AS quality,
           0.32 * m['demand'] + 0.22 * quality + 0.18 * (sentiment_score + 1) / 2 + 0.16 * m['ratio']
               + 0.12 * m['campaign_efficiency'] - 0.18 * weather_penalty AS unclipped
    FROM derived JOIN (SELECT id, map(list(name), list(scaled)) AS m FROM scaled_cells GROUP BY id) USING (id)
)
SELECT
    * EXCLUDE (id, ratio, demand, m, quality, unclipped),
    quality AS quality_score,
    0.35 * m['attractiveness'] + 0.25 * m['visitors'] + 0.25 * m['demand_index'] + 0.15 * m['review_count']
        AS tourism_score,
    ratio AS attractiveness_cost_ratio,
    demand AS forecasted_demand,
    CASE WHEN unclipped < 0 THEN 0 WHEN unclipped > 1 THEN 1 ELSE unclipped END AS marketing_priority,
    round_even((25000 + 75000 * marketing_priority) / 100, 0) * 100 AS recommended_budget,
    weather_penalty < 0.65 AS business_rule_weather_ok
FROM scored
