WITH polls AS (SELECT DISTINCT network, snapshot_at FROM station_status),
seen AS (
    SELECT station_id, network, count(snapshot_at) AS readings,
           min(snapshot_at) AS first_seen, max(snapshot_at) AS last_seen
    FROM stations LEFT JOIN station_status USING (station_id, network)
    GROUP BY ALL)
SELECT *,
       (SELECT count(*) FROM polls
        WHERE network = seen.network AND snapshot_at BETWEEN first_seen AND last_seen) - readings
           AS polls_missed,
       CASE WHEN readings = 0 THEN 'never'
            WHEN last_seen = (SELECT max(snapshot_at) FROM polls WHERE network = seen.network)
                THEN 'live'
            ELSE 'absent' END AS status
FROM seen
