SELECT 'weather' AS feed, landing_id, verdict, entries FROM {{forecast_shapes}}
UNION ALL
SELECT 'station', landing_id, verdict, entries FROM {{poll_shapes(station_feeds)}}
