WITH landings AS (
    SELECT feed, landing_id, city,
           1 + bool_or(extracted_at >= '2025-10-29')
                   OVER (PARTITION BY feed ORDER BY landing_id)::integer AS run
    FROM (SELECT 'weather' AS feed, landing_id, city, extracted_at FROM weather_feeds
          UNION
          SELECT 'station', landing_id, city, extracted_at FROM station_feeds)),
hours AS (SELECT DISTINCT landing_id, city, observed_at FROM {{accepted_hours}}),
readings AS {{accepted_readings(station_feeds)}},
offers(table_name, feed, landing_id, name, moment) AS (
    SELECT 'weather_hours', 'weather', landing_id, city, epoch_us(observed_at) FROM hours
    UNION ALL SELECT 'stations', 'station', landing_id, station_id, 0 FROM readings
    UNION ALL SELECT 'station_status', 'station', landing_id, station_id, epoch_us(snapshot_at)
    FROM readings
    UNION ALL
    SELECT DISTINCT 'payload_archive', 'station', landing_id, source, epoch_us(extracted_at)
    FROM station_feeds SEMI JOIN readings USING (landing_id)),
arrivals(table_name, name, moment, run) AS (
    SELECT table_name, name, moment, run FROM offers JOIN landings USING (feed, landing_id)
    UNION ALL SELECT 'weather_hours', city, epoch_us(observed_at), 0 FROM weather_hours
    UNION ALL SELECT 'stations', station_id, 0, 0 FROM stations
    UNION ALL SELECT 'station_status', station_id, epoch_us(snapshot_at), 0 FROM station_status
    UNION ALL SELECT 'payload_archive', source, epoch_us(extracted_at), 0 FROM payload_archive),
keys AS (
    SELECT table_name, min(run) AS first_run, max(run) AS last_run
    FROM arrivals GROUP BY table_name, name, moment),
rejected AS (
    FROM landings ANTI JOIN offers USING (feed, landing_id)
    WHERE feed = 'station' OR city IN (SELECT city FROM cities))
SELECT run_number, own AS table_name,
       (SELECT count(*) FROM keys WHERE table_name = own AND first_run < run_number) AS rows_before,
       (SELECT count(*) FROM arrivals WHERE table_name = own AND run = run_number) AS rows_loaded,
       (SELECT count(*) FROM keys WHERE table_name = own AND first_run <= run_number) AS rows_after,
       (SELECT count(*) FROM rejected
        WHERE run = run_number AND feed = if(own = 'weather_hours', 'weather', 'station'))
           AS documents_rejected,
       if(own = 'stations',
          (SELECT count(*) FROM keys WHERE table_name = own AND last_run = run_number), NULL)
           AS rows_stamped
FROM unnest([1, 2, 3]) AS runs(run_number),
     unnest(['weather_hours', 'stations', 'station_status', 'payload_archive']) AS names(own)
