SELECT r.*, city, station_name, latitude, longitude
FROM {{readings}} r JOIN stations USING (station_id)
