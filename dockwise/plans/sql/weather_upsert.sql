WITH batch AS (
    FROM {{incoming_hours}}
    WHERE temperature_c IS NOT NULL AND precipitation_mm IS NOT NULL AND weather_code IS NOT NULL)
SELECT batch.*, if(held.city IS NULL, 'inserted', 'updated') AS action,
       coalesce(batch.extracted_at < held.extracted_at, false) AS stale_overwrite
FROM batch LEFT JOIN weather_hours held USING (city, observed_at)
UNION ALL
SELECT *, 'kept', false
FROM {{with_indicators(weather_hours)}} ANTI JOIN batch USING (city, observed_at)
