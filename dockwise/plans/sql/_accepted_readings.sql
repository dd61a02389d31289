WITH flat AS {{poll_entries($1)}},
polled AS {{typed_values(flat)}}
FROM polled
WHERE landing_id IN (SELECT landing_id FROM {{poll_figures(landing_id)}} WHERE verdict = 'ok')
