WITH archived AS {{numbered_archive}},
flat AS {{poll_entries(archived)}},
compared AS (
    SELECT a.source, a.extracted_at, count(e.station_id) AS entries,
           count(e.station_id) FILTER (s.station_id IS NULL) AS missing_rows,
           count(*) FILTER (e.available_bikes != s.available_bikes
                            OR e.available_ebikes != s.available_ebikes
                            OR e.available_docks != s.available_docks) AS differing_rows
    FROM archived a
    LEFT JOIN {{typed_values(flat)}} e USING (landing_id)
    LEFT JOIN station_status s ON s.station_id = e.station_id AND s.snapshot_at = e.snapshot_at
    GROUP BY a.source, a.extracted_at)
SELECT *, CASE WHEN entries = 0 THEN 'unreadable'
               WHEN missing_rows = entries THEN 'not_loaded'
               WHEN missing_rows > 0 THEN 'partial'
               WHEN differing_rows > 0 THEN 'differs'
               ELSE 'ok' END AS status
FROM compared
