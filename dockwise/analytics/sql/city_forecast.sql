SELECT observed_at, estimated_mobility_demand, row_number() OVER (ORDER BY observed_at) AS position
FROM {{with_indicators(weather_hours)}}
WHERE city = 'Marnevolde'
