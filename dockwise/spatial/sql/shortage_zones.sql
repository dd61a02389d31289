WITH placed AS (
    SELECT *, dense_rank() OVER (ORDER BY network, snapshot_at) AS scope
    FROM {{known_readings}}
    WHERE available_bikes = 0 AND {{is_mappable}}),
links AS (
    SELECT scope, a.station_id, b.station_id AS other_id
    FROM placed a JOIN placed b USING (scope)
    WHERE {{distance}} <= 500)
SELECT network, snapshot_at, root AS zone_id, count(*) AS stations,
       sum(available_docks)::bigint AS free_docks
FROM placed JOIN {{least_reachable}} USING (scope, station_id)
GROUP BY ALL
HAVING count(*) >= 2
