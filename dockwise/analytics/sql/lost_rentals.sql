WITH steps AS (
    SELECT station_id, greatest(-change, 0) AS taken,
           lag(is_renting AND available_bikes > 0) OVER history AS was_offering,
           lag(local_at) OVER history AS began_at
    FROM {{readings}}
    WINDOW history AS (PARTITION BY station_id ORDER BY snapshot_at)
    QUALIFY is_step),
priced AS (
    SELECT *, avg(taken) FILTER (was_offering)
               OVER (PARTITION BY station_id, isodow(began_at) > 5, hour(began_at)) AS usual
    FROM steps)
SELECT station_id, count(*) FILTER (NOT was_offering) AS polls_without_bike,
       count(*) FILTER (usual IS NULL) AS unpriced_polls,
       coalesce(sum(taken) FILTER (was_offering), 0)::bigint AS rentals_seen,
       coalesce(sum(usual) FILTER (NOT was_offering), 0) AS rentals_lost
FROM priced
GROUP BY station_id
HAVING polls_without_bike > 0
