-- Every numeric cell of the gold table.
SELECT id, column_name, x
FROM (
    SELECT row_number() OVER () AS id,
           COLUMNS(* EXCLUDE (country, destination, destination_original, business_rule_weather_ok))::DOUBLE
    FROM gold_table
) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (id))))
