SELECT *, (sum(empty_readings) OVER (PARTITION BY network))::bigint AS network_empty_readings
FROM (SELECT network, station_id, count(*) AS empty_readings
      FROM station_status WHERE available_bikes = 0 GROUP BY ALL)
QUALIFY empty_readings * 50 >= network_empty_readings
