FROM (SELECT * REPLACE ({{local_time(observed_at)}} AS observed_at) FROM {{forecast_entries}})
QUALIFY bool_and(observed_at IS NOT NULL AND temperature_c IS NOT NULL
                 AND precipitation_mm IS NOT NULL AND weather_code IS NOT NULL)
        OVER (PARTITION BY landing_id)
