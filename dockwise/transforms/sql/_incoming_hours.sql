WITH last_records AS (
    FROM {{incoming_forecasts}}
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY city, observed_at))
FROM {{with_indicators(last_records)}}
