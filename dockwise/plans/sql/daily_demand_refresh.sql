WITH scored AS {{loaded_weather}},
touched AS (
    SELECT DISTINCT city, observed_at::date AS forecast_date, true AS hit FROM {{accepted_hours}})
SELECT * EXCLUDE (hours, hit), coalesce(hit, false) AS refreshed
FROM {{daily_demand(scored)}} LEFT JOIN touched USING (city, forecast_date)
