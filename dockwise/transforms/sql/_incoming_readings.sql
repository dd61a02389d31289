WITH timed AS (SELECT * REPLACE ({{instant(snapshot_at)}} AS snapshot_at) FROM station_records)
FROM {{typed_values(timed)}}
WHERE snapshot_at IS NOT NULL
