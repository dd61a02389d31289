SELECT city, local_at::date AS local_date,
       CASE WHEN precipitation_mm IS NULL THEN 'unknown'
            WHEN precipitation_mm > 0 THEN 'rainy'
            ELSE 'dry' END AS weather,
       count(*) AS readings, count(*) FILTER (available_bikes = 0) AS empty_readings,
       avg(available_bikes) AS avg_bikes
FROM {{known_readings}} LEFT JOIN weather_hours USING (city, observed_at)
GROUP BY ALL
