FROM {{known_readings}} QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY network)
