-- Expects a symmetric relation `links(scope, station_id, other_id)` that links each id to itself.
-- The least id of a component is also the least of its neighbours, so only such ids set out.
WITH RECURSIVE reached(scope, station_id, root) AS (
    SELECT scope, station_id, station_id FROM links
    GROUP BY scope, station_id HAVING station_id = min(other_id)
    UNION
    SELECT scope, other_id, root FROM reached JOIN links USING (scope, station_id))
SELECT scope, station_id, min(root) AS root FROM reached GROUP BY ALL
