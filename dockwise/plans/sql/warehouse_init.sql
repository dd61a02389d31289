WITH dates(table_name, day) AS (
    SELECT 'weather_hours', observed_at::date FROM weather_hours
    UNION ALL SELECT 'stations', timezone('UTC', updated_at)::date FROM stations
    UNION ALL SELECT 'station_status', timezone('UTC', snapshot_at)::date FROM station_status
    UNION ALL SELECT 'payload_archive', timezone('UTC', extracted_at)::date FROM payload_archive)
SELECT table_name, count(day) AS row_count, count(DISTINCT day) AS date_count,
       min(day) AS first_date, max(day) AS last_date
FROM unnest(['weather_hours', 'stations', 'station_status', 'payload_archive', 'run_audit'])
    AS names(table_name)
LEFT JOIN dates USING (table_name)
GROUP BY table_name
