SELECT station_id, station_name, city, snapshot_at, available_bikes, available_ebikes,
       available_docks, occupancy_pct, availability_state
FROM {{known_readings}}
