SELECT *,
       if(capacity = 0, 0, round_even(available_bikes / capacity * 100 * 10, 0) / 10)
           AS occupancy_pct,
       CASE WHEN NOT (is_renting AND is_returning) THEN 'unavailable'
            WHEN available_docks = 0 THEN 'full'
            WHEN available_bikes = 0 THEN 'empty'
            ELSE 'healthy' END AS availability_state
FROM $1
