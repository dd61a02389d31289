SELECT station_id, snapshot_at, city, available_bikes, observed_at AS local_hour, temperature_c,
       precipitation_mm, is_rainy, estimated_mobility_demand
FROM {{known_readings}} LEFT JOIN {{with_indicators(weather_hours)}} USING (city, observed_at)
