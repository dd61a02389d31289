WITH archived AS {{loaded_archive}}
SELECT source, extracted_at, network, city, landing_id, entries AS station_count
FROM {{poll_shapes(archived)}}
