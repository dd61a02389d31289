SELECT network, lag(snapshot_at) OVER polls AS gap_start, snapshot_at AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 6e7 AS gap_minutes,
       lag(stations) OVER polls AS stations_before, stations AS stations_after
FROM (SELECT network, snapshot_at, count(*) AS stations FROM station_status GROUP BY ALL)
WINDOW polls AS (PARTITION BY network ORDER BY snapshot_at)
QUALIFY gap_minutes > 90
