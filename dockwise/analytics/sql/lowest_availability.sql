SELECT network,
       (row_number() OVER (PARTITION BY network ORDER BY available_bikes, station_id))::integer
           AS position,
       station_id, station_name, available_bikes, availability_state
FROM {{live}}
QUALIFY position <= 15
