SELECT *,
       (rank() OVER (PARTITION BY network, flow_date ORDER BY bikes_in + bikes_out DESC))::integer
           AS busy_rank
FROM (SELECT network, station_id, local_at::date AS flow_date,
             sum(greatest(change, 0))::bigint AS bikes_in,
             sum(greatest(-change, 0))::bigint AS bikes_out, max(abs(change)) AS largest_change
      FROM {{readings}} WHERE minutes_since <= 90 GROUP BY ALL)
