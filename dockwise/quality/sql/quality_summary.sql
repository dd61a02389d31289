WITH polled AS {{incoming_readings}}
SELECT network, snapshot_at, row_count AS stations, empty_stations, full_stations, avg_occupancy_pct
FROM {{poll_figures(network, snapshot_at)}}
WHERE verdict = 'ok'
