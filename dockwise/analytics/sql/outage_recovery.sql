WITH spells AS (
    SELECT network, availability_state, readings, ended_at
    FROM {{outages}} JOIN stations USING (station_id)),
lengths AS (
    SELECT network, availability_state, polls,
           count(*) FILTER (readings > polls OR ended_at IS NOT NULL) AS watched,
           count(ended_at) FILTER (readings = polls) AS ended
    FROM (SELECT DISTINCT network, availability_state, readings AS polls FROM spells)
    JOIN spells USING (network, availability_state)
    WHERE readings >= polls
    GROUP BY ALL)
SELECT *, product(1 - ended / greatest(watched, 1))
           OVER (PARTITION BY network, availability_state ORDER BY polls) AS still_out_share
FROM lengths
