SELECT CASE WHEN city IS NULL THEN 'all' WHEN network IS NULL THEN 'city'
            WHEN week_start IS NULL THEN 'network' ELSE 'week' END AS level,
       city, network, week_start, count(*) AS readings, count(DISTINCT station_id) AS stations,
       count(*) FILTER (availability_state = 'healthy') AS healthy_readings,
       count(*) FILTER (availability_state = 'empty') AS empty_readings,
       count(*) FILTER (availability_state = 'full') AS full_readings,
       count(*) FILTER (availability_state = 'unavailable') AS unavailable_readings
FROM (SELECT *, date_trunc('week', local_at)::date AS week_start FROM {{known_readings}})
GROUP BY ROLLUP (city, network, week_start)
HAVING count(*) > 0
