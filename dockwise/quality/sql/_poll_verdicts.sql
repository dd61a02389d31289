WITH polled AS {{incoming_readings}}
SELECT network, snapshot_at, row_count, negative_rows, duplicate_rows, verdict
FROM {{poll_figures(network, snapshot_at)}}
