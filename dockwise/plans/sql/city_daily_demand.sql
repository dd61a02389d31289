WITH scored AS {{with_indicators(weather_hours)}}
SELECT * EXCLUDE (hours) FROM {{daily_demand(scored)}}
