WITH flat AS {{poll_entries(station_feeds)}},
polled AS {{typed_values(flat)}},
judged AS (
    SELECT landing_id, source, extracted_at, entries, md5(source || '/' || landing_id) AS digest,
           nullif(coalesce(figures.verdict, shapes.verdict), 'ok') AS reason,
           empty_stations, full_stations, avg_occupancy_pct
    FROM {{poll_shapes(station_feeds)}} shapes
    LEFT JOIN {{poll_figures(landing_id)}} figures USING (landing_id))
SELECT landing_id,
       concat_ws('-', digest[1:8], digest[9:12], '3' || digest[14:16], '8' || digest[18:20],
                 digest[21:32]) AS run_id,
       source, extracted_at AS started_at, if(reason IS NULL, 'success', 'failed') AS status,
       reason, if(reason IS NULL, entries, 0) AS rows_loaded, entries AS source_station_count,
       if(reason IS NULL, empty_stations, NULL)::integer AS empty_stations,
       if(reason IS NULL, full_stations, NULL)::integer AS full_stations,
       if(reason IS NULL, avg_occupancy_pct, NULL) AS avg_occupancy_pct
FROM judged
