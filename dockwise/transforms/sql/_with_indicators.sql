SELECT city, observed_at, temperature_c, precipitation_mm, weather_code,
       coalesce(precipitation_mm > 0, false) AS is_rainy,
       dayname(observed_at) AS day_of_week,
       hour(observed_at)::integer AS hour,
       CASE WHEN precipitation_mm IS NOT NULL THEN greatest(20, round_even(
           100 + if(hour(observed_at) IN (7, 8, 9, 16, 17, 18), 20, 0)
               - least(12 * precipitation_mm, 55), 0)) END AS estimated_mobility_demand,
       extracted_at
FROM $1
