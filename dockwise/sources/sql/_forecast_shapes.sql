WITH bodies AS (
    SELECT *, {{json_object(payload)}} AS body FROM (SELECT DISTINCT * FROM weather_feeds)),
lists AS (
    SELECT landing_id, city, extracted_at, body IS NULL AS is_bad,
           {{json_array(body -> '$.hourly.time')}} AS times,
           {{json_array(body -> '$.hourly.temperature_2m')}} AS temperatures,
           {{json_array(body -> '$.hourly.precipitation')}} AS amounts,
           {{json_array(body -> '$.hourly.weather_code')}} AS codes
    FROM bodies),
sized AS (SELECT *, [len(times), len(temperatures), len(amounts), len(codes)] AS sizes FROM lists)
SELECT *,
       CASE WHEN is_bad THEN 'bad_json'
            WHEN list_count(sizes) < 4 THEN 'missing_key'
            WHEN list_min(sizes) < list_max(sizes) THEN 'uneven'
            WHEN len(times) = 0 THEN 'empty'
            ELSE 'ok' END AS verdict,
       if(list_count(sizes) = 4, len(times), NULL)::integer AS entries
FROM sized
