SELECT source, count(position) AS entries,
       count(source_updated_at) FILTER (
           coalesce((listed[position + 1] -> '$.extra.last_updated')::varchar, 'null')
           IN ('null', '""', '0', '0.0', 'false', '[]', '{}')) AS fallbacks,
       count(position) FILTER (source_updated_at IS NULL) AS missing,
       count(source_updated_at) FILTER ({{source_time(source_updated_at)}} IS NULL) AS unreadable
FROM {{poll_shapes(station_feeds)}} LEFT JOIN {{poll_entries(station_feeds)}} USING (landing_id)
GROUP BY source
