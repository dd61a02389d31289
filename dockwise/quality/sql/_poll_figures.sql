-- Expects a relation `polled` of typed readings; the argument lists the columns that name a poll.
SELECT *, CASE WHEN row_count < 100 THEN 'too_few'
               WHEN negative_rows > 0 THEN 'negative'
               WHEN duplicate_rows > 0 THEN 'duplicate'
               ELSE 'ok' END AS verdict
FROM (
    SELECT $1, count(*) AS row_count,
           count(*) FILTER (
               least(available_bikes, available_ebikes, available_docks, occupancy_pct) < 0)
               AS negative_rows,
           count(*) - count(DISTINCT [station_id]) AS duplicate_rows,
           count(*) FILTER (available_bikes = 0) AS empty_stations,
           count(*) FILTER (available_docks = 0) AS full_stations,
           round_even(sum((occupancy_pct * 10)::bigint) / count(*), 0) / 10 AS avg_occupancy_pct
    FROM polled
    GROUP BY $1)
