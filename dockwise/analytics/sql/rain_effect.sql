SELECT city, hour(observed_at) IN (7, 8, 9, 16, 17, 18) AS commute,
       precipitation_mm > 0 AS is_rainy, count(*) AS readings,
       avg((available_bikes = 0)::integer) AS empty_share,
       avg((available_docks = 0)::integer) AS full_share,
       count(*) FILTER (is_step) AS steps, avg(abs(change)) FILTER (is_step) AS avg_bike_change
FROM {{known_readings}} JOIN weather_hours USING (city, observed_at)
GROUP BY ALL
