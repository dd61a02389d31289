FROM (FROM station_feeds
      WHERE landing_id IN (SELECT landing_id FROM {{accepted_readings(station_feeds)}})
      UNION ALL BY NAME
      FROM payload_archive)
QUALIFY row_number() OVER (PARTITION BY source, extracted_at ORDER BY landing_id NULLS FIRST) = 1
