WITH marked AS (
    SELECT *, epoch_us(next_at) - epoch_us(snapshot_at) <= 5400000000 AS is_followed,
           sum(if(minutes_since <= 90 AND previous_state = availability_state, 0, 1))
               OVER (PARTITION BY station_id ORDER BY snapshot_at) AS episode
    FROM {{readings}})
SELECT station_id, min(snapshot_at) OVER spell AS started_at, availability_state,
       snapshot_at AS last_seen_at, count(*) OVER spell AS readings,
       if(is_followed, next_at, NULL) AS ended_at,
       if(is_followed, following_state, NULL) AS next_state
FROM marked
WHERE availability_state != 'healthy'
WINDOW spell AS (PARTITION BY station_id, episode)
QUALIFY snapshot_at = max(snapshot_at) OVER spell
