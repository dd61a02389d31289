SELECT network, count(source) AS archived_documents, count(station_id) AS stations,
       count(snapshot_at) AS snapshots, count(DISTINCT snapshot_at) AS polls,
       coalesce(sum(available_bikes), 0)::bigint AS total_bikes
FROM (SELECT network, source FROM {{loaded_archive}}
      UNION ALL BY NAME
      SELECT network, station_id FROM {{loaded_stations}}
      UNION ALL BY NAME
      SELECT network, snapshot_at, available_bikes FROM {{loaded_history}})
GROUP BY network
