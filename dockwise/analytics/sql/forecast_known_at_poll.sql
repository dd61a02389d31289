SELECT p.*, f.extracted_at AS forecast_extracted_at, f.precipitation_mm
FROM (SELECT network, city, snapshot_at, count(DISTINCT station_id) AS stations
      FROM {{incoming_readings}} GROUP BY ALL) p
LEFT JOIN {{incoming_forecasts}} f
    ON f.city = p.city AND f.precipitation_mm IS NOT NULL AND f.extracted_at <= p.snapshot_at
    AND f.observed_at = date_trunc('hour', timezone('Europe/Brussels', p.snapshot_at))
QUALIFY row_number() OVER (PARTITION BY p.network, p.city, p.snapshot_at
                           ORDER BY f.extracted_at DESC, f.ingest_seq DESC) = 1
