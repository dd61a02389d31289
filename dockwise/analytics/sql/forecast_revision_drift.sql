WITH fetches AS (
    FROM {{incoming_forecasts}}
    WHERE temperature_c IS NOT NULL AND precipitation_mm IS NOT NULL
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY city, observed_at, extracted_at)),
compared AS (
    SELECT *, first_value(temperature_c) OVER newest AS final_c,
           first_value(precipitation_mm) OVER newest AS final_mm
    FROM fetches
    WINDOW newest AS (PARTITION BY city, observed_at ORDER BY extracted_at DESC)
    QUALIFY row_number() OVER newest > 1)
SELECT city,
       (observed_at::date - timezone('Europe/Brussels', extracted_at)::date)::integer AS lead_days,
       count(*) AS comparisons, avg(abs(temperature_c - final_c)) AS temperature_drift,
       avg(abs(precipitation_mm - final_mm)) AS precipitation_drift,
       count(*) FILTER ((precipitation_mm > 0) != (final_mm > 0)) AS rain_flips
FROM compared
GROUP BY ALL
