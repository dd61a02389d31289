WITH bodies AS (SELECT *, {{json_object(payload)}} AS body FROM (SELECT DISTINCT * FROM $1)),
lists AS (SELECT *, {{json_array(body -> '$.network.stations')}} AS listed FROM bodies)
SELECT *, len(listed)::integer AS entries,
       CASE WHEN body IS NULL THEN 'bad_json'
            WHEN listed IS NULL THEN 'missing_key'
            WHEN len(listed) = 0 THEN 'empty'
            WHEN len(listed) > len(list_filter(listed, lambda entry:
                     json_type(entry, '$.id') = 'VARCHAR' AND json_type(entry, '$.name') = 'VARCHAR'
                     AND {{is_number(entry, '$.latitude')}}
                     AND {{is_number(entry, '$.longitude')}}))
                THEN 'missing_field'
            ELSE 'ok' END AS verdict
FROM lists
