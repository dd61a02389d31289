SELECT city, observed_at, day_of_week, hour, is_rainy,
       if(hour IN (7, 8, 9, 16, 17, 18), 20, 0)::double AS commute_bonus,
       least(12 * precipitation_mm, 55) AS rain_penalty, estimated_mobility_demand
FROM {{with_indicators(weather_hours)}}
