WITH copies(table_name, n) AS (
    SELECT 'stations', count(*) FROM stations GROUP BY station_id
    UNION ALL SELECT 'station_status', count(*) FROM station_status GROUP BY station_id, snapshot_at
    UNION ALL SELECT 'weather_hours', count(*) FROM weather_hours GROUP BY city, observed_at
    UNION ALL SELECT 'payload_archive', count(*) FROM payload_archive GROUP BY source, extracted_at
    UNION ALL SELECT 'weather_records', count(*) FROM weather_records GROUP BY city, observed_at
    UNION ALL SELECT 'station_feeds', count(*) FROM station_feeds GROUP BY source, extracted_at
    UNION ALL
    SELECT 'station_records', count(*) FROM station_records GROUP BY station_id, snapshot_at)
SELECT table_name, coalesce(sum(n), 0)::bigint AS row_count, count(n) AS key_count,
       count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS most_rows,
       repeated_keys = 0 AS passed
FROM unnest(['stations', 'station_status', 'weather_hours', 'payload_archive', 'weather_records',
             'station_feeds', 'station_records']) AS names(table_name)
LEFT JOIN copies USING (table_name)
GROUP BY table_name
