WITH dimension AS (
    SELECT station_id, station_name IS NULL OR latitude IS NULL OR longitude IS NULL AS has_null
    FROM (FROM stations UNION ALL BY NAME FROM {{first_attributes}})),
offered(table_name, name, moment, has_null, is_orphan) AS (
    SELECT 'stations', station_id, 0, has_null, false FROM dimension
    UNION ALL
    SELECT 'station_status', station_id, epoch_us(snapshot_at), station_id IS NULL,
           station_id NOT IN (SELECT station_id FROM dimension WHERE NOT has_null)
    FROM (FROM station_status UNION ALL BY NAME FROM {{incoming_readings}})
    UNION ALL
    SELECT 'weather_hours', city, epoch_us(observed_at),
           temperature_c IS NULL OR precipitation_mm IS NULL OR weather_code IS NULL, false
    FROM (FROM weather_hours UNION ALL BY NAME FROM {{incoming_hours}})
    UNION ALL
    SELECT 'payload_archive', source, epoch_us(extracted_at), payload IS NULL, false
    FROM (FROM payload_archive
          UNION ALL BY NAME
          FROM station_feeds
          WHERE landing_id IN (SELECT landing_id FROM {{accepted_readings(station_feeds)}}))),
counted AS (
    SELECT table_name, count(has_null) AS rows_offered, count(*) FILTER (has_null) AS null_rows,
           count(*) FILTER (NOT has_null AND is_orphan) AS orphan_rows,
           count(DISTINCT (name, moment)) FILTER (NOT has_null AND NOT is_orphan) AS rows_stored
    FROM unnest(['stations', 'station_status', 'weather_hours', 'payload_archive'])
        AS names(table_name)
    LEFT JOIN offered USING (table_name)
    GROUP BY table_name)
SELECT * EXCLUDE (rows_stored),
       rows_offered - null_rows - orphan_rows - rows_stored AS repeated_rows, rows_stored
FROM counted
