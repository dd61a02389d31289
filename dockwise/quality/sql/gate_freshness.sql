SELECT network, snapshot_at, max(source_updated_at) AS newest_source_at,
       (epoch_us(snapshot_at) - epoch_us(newest_source_at)) / 6e7 AS age_minutes,
       coalesce(age_minutes <= 180, true) AS passed
FROM {{incoming_readings}}
GROUP BY network, snapshot_at
