WITH marked AS (
    SELECT *, count(*) FILTER (available_bikes != 0)
                  OVER (PARTITION BY station_id ORDER BY snapshot_at) AS run
    FROM {{readings}})
SELECT station_id, min(snapshot_at) AS empty_since,
       list(snapshot_at ORDER BY snapshot_at)[3] AS alert_at,
       last(next_at ORDER BY snapshot_at) AS cleared_at
FROM marked
WHERE available_bikes = 0
GROUP BY station_id, run
HAVING count(*) >= 3
