SELECT station_id, network, city, station_name, latitude, longitude, {{count(capacity)}} AS capacity
FROM station_records
WHERE station_id IS NOT NULL
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY station_id)
