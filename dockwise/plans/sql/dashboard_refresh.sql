SELECT snapshot_at, count(*) AS live_stations, sum(available_bikes)::bigint AS bikes_available,
       count(*) FILTER (available_bikes = 0) AS empty_stations,
       format('{:,}', live_stations) AS stations_label,
       format('{:,}', bikes_available) AS bikes_label,
       format('{:,}', empty_stations) AS empty_label,
       strftime(timezone('UTC', snapshot_at), '%d %b %Y, %H:%M UTC') AS snapshot_label,
       (SELECT count(*) FROM weather_hours WHERE city = 'Marnevolde') AS forecast_hours
FROM (FROM {{staged_readings}} QUALIFY snapshot_at = max(snapshot_at) OVER ())
GROUP BY snapshot_at
