WITH batch AS (
    FROM {{first_attributes}}
    WHERE station_name IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude))
SELECT *, timestamptz '2025-10-30 00:00:00+00' AS updated_at FROM batch
UNION ALL
SELECT * FROM stations ANTI JOIN batch USING (station_id)
