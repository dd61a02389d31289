WITH staged AS {{staged_readings}}
SELECT 'stg_weather' AS relation, 'view' AS kind, count(*) AS row_count,
       count(DISTINCT city) AS city_count
FROM weather_hours
UNION ALL
SELECT 'stg_station_status', 'view', count(*), count(DISTINCT city) FROM staged
UNION ALL
SELECT 'city_daily_demand', 'table', count(DISTINCT (city, observed_at::date)), count(DISTINCT city)
FROM weather_hours
UNION ALL
SELECT 'station_latest_status', 'table', count(DISTINCT station_id), count(DISTINCT city)
FROM staged
