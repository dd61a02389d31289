WITH placed AS (FROM stations WHERE {{is_mappable}}),
links AS (
    SELECT city AS scope, a.station_id, b.station_id AS other_id
    FROM placed a JOIN placed b USING (city)
    WHERE {{distance}} <= 300)
SELECT station_id, city, root AS cluster_id, count(*) OVER (PARTITION BY root) AS cluster_stations,
       (sum(capacity) OVER (PARTITION BY root))::bigint AS cluster_capacity
FROM placed JOIN {{least_reachable}} USING (station_id)
