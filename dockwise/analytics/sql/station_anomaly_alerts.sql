WITH baselines AS (
    SELECT *, count(*) OVER past AS n, sum(available_bikes) OVER past AS total,
           sum(available_bikes::hugeint * available_bikes) OVER past AS squares,
           n * available_bikes - total AS excess
    FROM {{readings}}
    WINDOW past AS (PARTITION BY station_id, hour(local_at), isodow(local_at) > 5
                    ORDER BY snapshot_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT station_id, snapshot_at, available_bikes, n AS baseline_count, total / n AS baseline_mean,
       if(excess < 0, 'low', 'high') AS direction
FROM baselines
WHERE n >= 5 AND abs(excess) >= 5 * n AND excess * excess > 9 * (n * squares - total * total)
