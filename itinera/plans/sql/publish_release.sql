-- The first release of an output folder, in which every recommendation is new.
SELECT country, destination, 'entered' AS movement,
       NULL::INTEGER AS previous_rank, rank_country AS current_rank,
       NULL::DOUBLE AS previous_priority, marketing_priority AS current_priority,
       NULL::DOUBLE AS previous_budget,
       round_even(43750 * count_if(rank_country = 1) OVER () * budget_weight / 100, 0) * 100 AS current_budget
FROM recommendations
