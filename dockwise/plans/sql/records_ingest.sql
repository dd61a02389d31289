WITH accepted AS (
    FROM {{incoming_readings}}
    SEMI JOIN (FROM {{poll_verdicts}} WHERE verdict = 'ok') USING (network, snapshot_at)
    WHERE station_id IS NOT NULL AND station_name IS NOT NULL
      AND NOT isnan(latitude) AND NOT isnan(longitude)),
appended AS (
    FROM accepted ANTI JOIN station_status USING (station_id, snapshot_at)
    QUALIFY row_number() OVER (PARTITION BY station_id, snapshot_at ORDER BY ingest_seq) = 1)
FROM {{reading_columns(appended)}}
JOIN (SELECT station_id, arg_max(station_name, ingest_seq) AS station_name
      FROM accepted GROUP BY station_id) USING (station_id)
