WITH newest AS (FROM {{known_readings}} QUALIFY snapshot_at = max(snapshot_at) OVER ())
SELECT r.*, station_name, latitude, longitude
FROM {{reading_columns(newest)}} r JOIN stations USING (station_id)
