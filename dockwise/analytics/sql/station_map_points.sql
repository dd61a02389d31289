SELECT network, station_id, snapshot_at, station_name, latitude, longitude, available_bikes,
       available_docks, occupancy_pct, availability_state
FROM {{live}}
