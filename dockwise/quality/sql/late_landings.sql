WITH landings AS (
    SELECT 'weather' AS feed, city AS origin, landing_id, extracted_at, payload FROM weather_feeds
    UNION
    SELECT 'station', source, landing_id, extracted_at, payload FROM station_feeds),
compared AS (
    SELECT feed, origin, row_number() OVER same_fetch > 1 AS is_repeat,
           payload IS DISTINCT FROM first_value(payload) OVER same_fetch AS is_changed,
           (epoch_us(max(extracted_at) OVER same_origin) - epoch_us(extracted_at)) / 6e7 AS behind
    FROM landings
    WINDOW same_fetch AS (PARTITION BY feed, origin, extracted_at ORDER BY landing_id),
           same_origin AS (PARTITION BY feed, origin ORDER BY landing_id))
SELECT feed, origin, count(*) AS documents, count(*) FILTER (is_repeat) AS redelivered,
       count(*) FILTER (is_changed) AS changed, count(*) FILTER (behind > 0) AS late,
       max(behind) AS max_lag_minutes
FROM compared
GROUP BY feed, origin
