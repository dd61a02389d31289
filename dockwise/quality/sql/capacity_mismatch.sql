SELECT station_id, count(*) AS readings, count(*) FILTER (shortfall > 0) AS short_readings,
       count(*) FILTER (shortfall < 0) AS over_readings, max(shortfall) AS max_shortfall,
       arg_max(shortfall, snapshot_at) AS latest_shortfall
FROM (SELECT *, capacity::bigint - available_bikes - available_docks AS shortfall
      FROM station_status WHERE capacity > 0)
GROUP BY station_id
HAVING bool_or(shortfall != 0)
