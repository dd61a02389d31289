SELECT station_id, network, city, station_name, latitude, longitude, capacity,
       coalesce(updated_at, timestamptz '2025-10-30 00:00:00+00') AS updated_at
FROM (FROM {{accepted_readings(station_feeds)}} UNION ALL BY NAME FROM stations)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY landing_id DESC NULLS LAST) = 1
