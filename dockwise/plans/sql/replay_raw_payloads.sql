WITH archived AS {{numbered_archive}},
readings AS {{accepted_readings(archived)}},
firsts AS (
    FROM readings QUALIFY landing_id = min(landing_id) OVER (PARTITION BY station_id, snapshot_at)),
attributes AS (
    SELECT station_id, station_name, capacity
    FROM readings QUALIFY landing_id = max(landing_id) OVER (PARTITION BY station_id))
SELECT * FROM {{reading_columns(firsts)}} JOIN attributes USING (station_id)
