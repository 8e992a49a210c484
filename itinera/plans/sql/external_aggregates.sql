SELECT country, destination,
       avg(CASE flight_price WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 END) AS flight_cost_level,
       sum(twentieths) / (20 * count(twentieths)) AS weather_penalty,
       count(*) FILTER (weather = 'bad') / count(*) AS bad_weather_share
FROM (
    SELECT *, CASE weather WHEN 'good' THEN 0 WHEN 'average' THEN 5 WHEN 'bad' THEN 14 END AS twentieths
    FROM clean_external
)
GROUP BY ALL
