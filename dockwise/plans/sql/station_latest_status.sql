SELECT * FROM {{staged_readings}}
QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY station_id)
