WITH kept AS (
    SELECT country, destination, destination_original,
           row_number() OVER (
               PARTITION BY country ORDER BY marketing_priority DESC, forecasted_demand DESC, destination
           )::INTEGER AS rank_country,
           marketing_priority, forecasted_demand, quality_score, sentiment_score, weather_penalty, campaign_efficiency
    FROM gold_table
    WHERE country IS NOT NULL AND business_rule_weather_ok
    QUALIFY rank_country <= 5
), printed AS (
    SELECT *, [
        coalesce(CASE WHEN f.x < 0 THEN '-' ELSE '' END || printf(
            f.layout,
            CASE WHEN abs(abs(f.x) - (floor(abs(f.x) * f.scale) + 0.5) / f.scale) <= 1e-8
                 THEN 2 * ceil(floor(abs(f.x) * f.scale) / 2) ELSE round(abs(f.x) * f.scale) END / f.scale
        ), 'nan')
        FOR f IN [
            {x: forecasted_demand, scale: 1, layout: '%.0f'}, {x: quality_score, scale: 100, layout: '%.2f'},
            {x: sentiment_score, scale: 100, layout: '%.2f'}, {x: weather_penalty, scale: 100, layout: '%.2f'}
        ]
    ] AS figures
    FROM kept
)
SELECT * EXCLUDE (figures),
       marketing_priority / nullif(sum(marketing_priority) OVER (), 0) AS budget_weight,
       round_even(350000 * budget_weight / 100, 0) * 100 AS allocated_budget,
       printf('Demand forecast=%s, quality=%s, sentiment=%s, weather penalty=%s',
              figures[1], figures[2], figures[3], figures[4]) AS recommendation_reason
FROM printed
