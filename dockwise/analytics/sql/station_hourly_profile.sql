SELECT station_id, if(isodow(local_at) > 5, 'weekend', 'weekday') AS day_type,
       hour(local_at)::integer AS hour, count(*) AS readings, avg(available_bikes) AS avg_bikes,
       median(available_bikes::double) AS median_bikes,
       avg((available_bikes = 0)::integer) AS empty_share,
       avg((available_docks = 0)::integer) AS full_share
FROM {{readings}}
GROUP BY ALL
