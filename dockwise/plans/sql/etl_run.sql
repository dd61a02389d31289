WITH hours AS {{accepted_hours}},
readings AS {{accepted_readings(station_feeds)}},
forecasts AS (
    SELECT count(DISTINCT (landing_id, observed_at)) AS offered,
           (SELECT count(DISTINCT landing_id) FROM weather_feeds SEMI JOIN cities USING (city))
           - count(DISTINCT landing_id) AS rejected
    FROM hours),
polls AS (
    SELECT count(*) AS offered, count(DISTINCT landing_id) AS accepted,
           (SELECT count(DISTINCT landing_id) FROM station_feeds) - accepted AS rejected
    FROM readings)
SELECT 'weather_hours' AS table_name, (SELECT count(*) FROM weather_hours) AS rows_before,
       offered AS rows_loaded, (SELECT count(*) FROM {{loaded_weather}}) AS rows_after,
       rejected AS documents_rejected
FROM forecasts
UNION ALL
SELECT 'stations', (SELECT count(*) FROM stations), offered,
       (SELECT count(*) FROM {{loaded_stations}}), rejected
FROM polls
UNION ALL
SELECT 'station_status', (SELECT count(*) FROM station_status), offered,
       (SELECT count(*) FROM {{loaded_history}}), rejected
FROM polls
UNION ALL
SELECT 'payload_archive', (SELECT count(*) FROM payload_archive), accepted,
       (SELECT count(*) FROM {{loaded_archive}}), rejected
FROM polls
