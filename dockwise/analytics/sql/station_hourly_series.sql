WITH offers AS (
    SELECT *,
           to_timestamp((floor(epoch(snapshot_at) / 3600) + unnest([0, 1, 2, 3])) * 3600) AS hour_at
    FROM station_status)
SELECT station_id, hour_at, snapshot_at, available_bikes, available_docks,
       epoch_us(hour_at) - epoch_us(snapshot_at) >= 3600000000 AS carried
FROM offers
WHERE snapshot_at <= hour_at AND epoch_us(hour_at) - epoch_us(snapshot_at) < 10800000000
QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY station_id, hour_at)
