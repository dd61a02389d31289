SELECT city, observed_at, temperature_c, precipitation_mm, is_rainy, estimated_mobility_demand,
       row_number() OVER (ORDER BY observed_at, city) AS position
FROM {{with_indicators(weather_hours)}}
