SELECT *, row_number() OVER (ORDER BY extracted_at, source) AS landing_id FROM payload_archive
