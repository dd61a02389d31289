WITH typed AS (
    SELECT * REPLACE (
        {{count(capacity)}} AS capacity,
        {{count(available_bikes)}} AS available_bikes,
        {{count(available_ebikes)}} AS available_ebikes,
        {{count(available_docks)}} AS available_docks,
        coalesce(is_renting, false) AS is_renting,
        coalesce(is_returning, false) AS is_returning,
        {{source_time(source_updated_at)}} AS source_updated_at)
    FROM $1)
FROM {{with_availability(typed)}}
