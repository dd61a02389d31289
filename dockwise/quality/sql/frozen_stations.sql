WITH numbered AS (
    SELECT *, max(snapshot_at) OVER (PARTITION BY station_id) AS newest,
           row_number() OVER (PARTITION BY station_id ORDER BY snapshot_at)
           - row_number() OVER (PARTITION BY station_id, source_updated_at ORDER BY snapshot_at)
               AS run
    FROM station_status)
SELECT station_id, min(snapshot_at) AS first_snapshot_at, max(snapshot_at) AS last_snapshot_at,
       source_updated_at, count(*) AS readings, bool_or(snapshot_at = newest) AS ongoing
FROM numbered
WHERE source_updated_at IS NOT NULL
GROUP BY station_id, source_updated_at, run
HAVING count(*) >= 6
