SELECT station_id, station_name, city, count(DISTINCT local_at::date) AS days_observed,
       count(DISTINCT local_at::date) FILTER (available_bikes = 0) AS empty_days,
       max(local_at::date) FILTER (available_bikes = 0) AS last_empty_date
FROM {{known_readings}}
WHERE hour(local_at) = 8
GROUP BY ALL
HAVING empty_days >= 3
