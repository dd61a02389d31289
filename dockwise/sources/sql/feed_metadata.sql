SELECT landing_id, source, extracted_at,
       if(json_exists(body, '$.network.name'), body ->> '$.network.name', network) AS network_name,
       entries AS station_count, strlen(payload) AS payload_bytes
FROM {{poll_shapes(station_feeds)}}
WHERE entries IS NOT NULL
