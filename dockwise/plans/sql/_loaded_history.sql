WITH winners AS (
    FROM (FROM {{accepted_readings(station_feeds)}}
          UNION ALL BY NAME
          FROM {{with_availability(station_status)}})
    QUALIFY row_number() OVER (PARTITION BY station_id, snapshot_at
                               ORDER BY landing_id NULLS FIRST) = 1)
FROM {{reading_columns(winners)}}
