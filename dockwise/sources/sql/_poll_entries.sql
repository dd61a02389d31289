WITH spread AS (
    SELECT landing_id, network, city, extracted_at,
           unnest(range(entries))::integer AS position, unnest(listed) AS entry
    FROM {{poll_shapes($1)}}
    WHERE verdict = 'ok'),
picked AS (
    SELECT *, entry -> '$.extra.slots' AS slots,
           coalesce(entry -> '$.free_bikes', '0') AS bikes,
           coalesce(entry -> '$.extra.ebikes', '0') AS ebikes,
           coalesce(entry -> '$.empty_slots', '0') AS docks,
           if(coalesce((entry -> '$.extra.last_updated')::varchar, 'null')
                  IN ('null', '""', '0', '0.0', 'false', '[]', '{}'),
              entry -> '$.timestamp', entry -> '$.extra.last_updated') AS reported
    FROM spread)
SELECT landing_id, position, network, city,
       entry ->> '$.id' AS station_id, entry ->> '$.name' AS station_name,
       (entry ->> '$.latitude')::double AS latitude, (entry ->> '$.longitude')::double AS longitude,
       {{json_text(slots)}} AS capacity, {{json_text(bikes)}} AS available_bikes,
       {{json_text(ebikes)}} AS available_ebikes, {{json_text(docks)}} AS available_docks,
       coalesce((entry -> '$.extra.renting')::varchar IN ('true', '1', '1.0'), false) AS is_renting,
       coalesce((entry -> '$.extra.returning')::varchar IN ('true', '1', '1.0'), false)
           AS is_returning,
       {{json_text(reported)}} AS source_updated_at, extracted_at AS snapshot_at
FROM picked
