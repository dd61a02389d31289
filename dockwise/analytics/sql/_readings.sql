-- Every stored reading on the local clock, beside the previous and the next one of its station.
SELECT *, timezone('Europe/Brussels', snapshot_at) AS local_at,
       date_trunc('hour', local_at) AS observed_at,
       (epoch_us(snapshot_at) - epoch_us(lag(snapshot_at) OVER history)) / 6e7 AS minutes_since,
       coalesce(minutes_since BETWEEN 30 AND 90, false) AS is_step,
       available_bikes::bigint - lag(available_bikes) OVER history AS change,
       lag(availability_state) OVER history AS previous_state,
       lead(availability_state) OVER history AS following_state,
       lead(snapshot_at) OVER history AS next_at
FROM {{with_availability(station_status)}}
WINDOW history AS (PARTITION BY station_id ORDER BY snapshot_at)
