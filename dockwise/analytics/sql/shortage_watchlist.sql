SELECT network, station_id, city, snapshot_at, available_bikes,
       estimated_mobility_demand AS peak_demand, w.observed_at AS peak_at
FROM {{live}} JOIN {{with_indicators(weather_hours)}} w USING (city)
WHERE is_renting AND capacity > 0 AND available_bikes::bigint * 5 < capacity
  AND w.observed_at > local_at AND w.observed_at <= local_at + INTERVAL 3 HOUR
  AND estimated_mobility_demand > 100
QUALIFY row_number() OVER (PARTITION BY network, station_id ORDER BY peak_demand DESC, peak_at) = 1
