SELECT *, bikes - lag(bikes) OVER (PARTITION BY network ORDER BY snapshot_at) AS bikes_change,
       max(bikes) OVER (PARTITION BY network ORDER BY epoch_us(snapshot_at)
                        RANGE 86399999999 PRECEDING) AS peak_bikes_24h
FROM (SELECT network, snapshot_at, count(*) AS stations, sum(available_bikes)::bigint AS bikes,
             sum(available_ebikes)::bigint AS ebikes, sum(available_docks)::bigint AS docks,
             count(*) FILTER (available_bikes = 0) AS empty_stations
      FROM station_status GROUP BY ALL)
