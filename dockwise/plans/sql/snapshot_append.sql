WITH appended AS (
    FROM {{incoming_readings}} ANTI JOIN station_status USING (station_id, snapshot_at)
    WHERE station_id IS NOT NULL
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY station_id, snapshot_at))
SELECT * FROM {{reading_columns(appended)}}
