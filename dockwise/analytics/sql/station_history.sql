WITH derived AS {{with_availability(station_status)}}
SELECT r.*, station_name, latitude, longitude, capacity,
       row_number() OVER (ORDER BY snapshot_at DESC, station_id) AS position
FROM {{reading_columns(derived)}} r JOIN stations USING (station_id)
