WITH spans AS (
    SELECT station_id, availability_state AS state, epoch_us(snapshot_at) AS starts,
           least(epoch_us(next_at), starts + 5400000000) AS ends,
           unnest([local_at::date, local_at::date + 1]) AS service_date
    FROM {{readings}}
    WHERE next_at IS NOT NULL),
pieces AS (
    SELECT *, least(ends, epoch_us(timezone('Europe/Brussels', (service_date + 1)::timestamp)))
              - greatest(starts, epoch_us(timezone('Europe/Brussels', service_date::timestamp)))
                  AS held
    FROM spans)
SELECT station_id, service_date,
       sum(if(state = 'healthy', held, 0)) / 6e7 AS healthy_minutes,
       sum(if(state = 'empty', held, 0)) / 6e7 AS empty_minutes,
       sum(if(state = 'full', held, 0)) / 6e7 AS full_minutes,
       sum(if(state = 'unavailable', held, 0)) / 6e7 AS unavailable_minutes
FROM pieces
WHERE held > 0
GROUP BY ALL
