WITH placed AS (
    FROM stations
    JOIN (SELECT station_id, min(snapshot_at) AS first_at, max(snapshot_at) AS last_at,
                 count(*) AS readings
          FROM station_status GROUP BY ALL) USING (station_id)
    WHERE {{is_mappable}}),
links AS (
    SELECT network AS scope, a.station_id, b.station_id AS other_id
    FROM placed a JOIN placed b USING (network)
    WHERE {{distance}} <= 25
      AND (a.last_at < b.first_at OR b.last_at < a.first_at OR a.station_id = b.station_id))
SELECT station_id,
       first_value(station_id) OVER (PARTITION BY root ORDER BY last_at DESC, station_id)
           AS current_id,
       count(*) OVER (PARTITION BY root) AS lineage_ids,
       (sum(readings) OVER (PARTITION BY root))::bigint AS lineage_readings,
       min(first_at) OVER (PARTITION BY root) AS first_seen
FROM placed JOIN {{least_reachable}} USING (station_id)
