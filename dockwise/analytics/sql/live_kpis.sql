SELECT network, snapshot_at, count(*) AS live_stations,
       sum(available_bikes)::bigint AS bikes_available,
       count(*) FILTER (available_bikes = 0) AS empty_stations
FROM {{live}}
GROUP BY ALL
