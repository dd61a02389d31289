SELECT floor(latitude * 100)::integer AS cell_y, floor(longitude * 100)::integer AS cell_x,
       hour(local_at)::integer AS hour, count(DISTINCT station_id) AS stations,
       count(*) AS readings, avg(available_bikes) AS avg_bikes,
       avg((available_bikes = 0)::integer) AS empty_share,
       avg((available_docks = 0)::integer) AS full_share
FROM {{known_readings}}
WHERE {{is_mappable}}
GROUP BY ALL
