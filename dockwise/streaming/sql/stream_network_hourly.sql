SELECT network, to_timestamp(floor(epoch(snapshot_at) / 3600) * 3600) AS window_start,
       count(*) AS readings, avg(available_bikes) AS avg_bikes,
       count(*) FILTER (available_bikes = 0) AS empty_readings,
       count(*) FILTER (available_docks = 0) AS full_readings,
       count(*) FILTER (NOT (is_renting AND is_returning)) AS unavailable_readings
FROM station_status
GROUP BY ALL
