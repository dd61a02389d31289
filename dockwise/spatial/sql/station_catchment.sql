WITH placed AS (FROM stations WHERE {{is_mappable}}),
grid_rows AS (SELECT *, round(latitude * 1000)::bigint + unnest(range(-6, 7)) AS y FROM placed),
boxes AS (
    SELECT station_id, y, round(longitude * 1000)::bigint + unnest(range(-54, 55)) AS unwrapped
    FROM grid_rows),
points AS (
    SELECT station_id, y / 1000 AS latitude,
           ((unwrapped + 540000) % 360000 - 180000) / 1000 AS longitude
    FROM boxes),
owned AS (
    SELECT station_id, b.latitude
    FROM placed a JOIN points b USING (station_id)
    WHERE {{distance}} <= 500
    QUALIFY row_number() OVER (PARTITION BY network, b.latitude, b.longitude
                               ORDER BY {{distance}}, station_id) = 1)
SELECT station_id, network, count(owned.latitude) AS grid_points,
       coalesce(sum(0.111195 ^ 2 * cos(radians(owned.latitude))), 0) AS area_km2
FROM placed LEFT JOIN owned USING (station_id)
GROUP BY ALL
