SELECT station_id, network, snapshot_at, source_updated_at, available_bikes, available_ebikes,
       available_docks, is_renting, is_returning, occupancy_pct, availability_state
FROM $1
