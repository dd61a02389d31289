SELECT table_name, station_id, min(network) AS network, count(*) AS orphan_rows
FROM (SELECT 'station_status' AS table_name, station_id, network FROM station_status
      UNION ALL
      SELECT 'station_records', station_id, network FROM station_records)
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM stations)
GROUP BY table_name, station_id
