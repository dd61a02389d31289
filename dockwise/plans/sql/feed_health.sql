WITH polled AS (
    SELECT source, started_at, reason
    FROM {{audit_rows}}
    QUALIFY row_number() OVER (PARTITION BY source, started_at
                               ORDER BY status = 'success' DESC, landing_id DESC) = 1),
feeds AS (
    SELECT source, count(*) AS polls, count(reason) AS failed_polls,
           max(started_at) FILTER (reason IS NULL) AS last_success_at,
           coalesce(list_position(list(reason IS NULL ORDER BY started_at DESC), true) - 1,
                    count(*)) AS failure_streak,
           first(reason ORDER BY started_at DESC) AS last_reason,
           (epoch_us(max(max(started_at)) OVER ()) - epoch_us(max(started_at))) / 6e7
               AS silent_minutes
    FROM polled
    GROUP BY source)
SELECT *, CASE WHEN last_success_at IS NULL THEN 'never_loaded'
               WHEN failure_streak > 0 THEN 'failing'
               WHEN silent_minutes > 180 THEN 'silent'
               ELSE 'ok' END AS health
FROM feeds
