WITH spread AS (
    SELECT source, landing_id, extracted_at,
           unnest(range(entries)) AS position, unnest(listed) AS entry
    FROM {{poll_shapes(station_feeds)}}),
objects AS (
    SELECT *, '' AS prefix FROM spread
    UNION ALL
    SELECT * REPLACE (entry -> '$.extra' AS entry), 'extra.' FROM spread),
fields AS (
    SELECT source, landing_id, extracted_at, position,
           prefix || unnest(json_keys(entry)) AS field,
           lower(unnest(json_type(entry, '$.*'))) AS kind
    FROM objects
    WHERE json_type(entry) = 'OBJECT')
SELECT source, field,
       CASE WHEN kind = 'varchar' THEN 'string'
            WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
            ELSE kind END AS json_type,
       count(DISTINCT (landing_id, position)) AS entries, count(DISTINCT landing_id) AS documents,
       min(extracted_at) AS first_seen, max(extracted_at) AS last_seen
FROM fields
GROUP BY ALL
