WITH firsts AS (
    SELECT *, (station_name, latitude, longitude, capacity) AS attributes
    FROM {{incoming_readings}}
    WHERE station_id IS NOT NULL
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY station_id, snapshot_at)),
changes AS (
    FROM firsts
    QUALIFY attributes IS DISTINCT FROM
            lag(attributes) OVER (PARTITION BY station_id ORDER BY snapshot_at))
SELECT station_id, (row_number() OVER versions)::integer AS version, station_name, latitude,
       longitude, capacity, snapshot_at AS valid_from, lead(snapshot_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY station_id ORDER BY snapshot_at)
