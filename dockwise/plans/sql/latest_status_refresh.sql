SELECT station_id, station_name, city, snapshot_at, available_bikes, available_ebikes,
       available_docks, occupancy_pct, availability_state
FROM {{loaded_history}} JOIN {{loaded_stations}} USING (station_id)
QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY station_id)
