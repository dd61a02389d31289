FROM (
    SELECT * REPLACE (
        {{local_time(observed_at)}} AS observed_at,
        {{instant(extracted_at)}} AS extracted_at,
        if(isnan(temperature_c), NULL, temperature_c) AS temperature_c,
        if(isnan(precipitation_mm), NULL, precipitation_mm) AS precipitation_mm)
    FROM weather_records)
WHERE observed_at IS NOT NULL AND extracted_at IS NOT NULL
