SELECT *, steps / sum(steps) OVER (PARTITION BY network, from_state) AS share
FROM (SELECT network, previous_state AS from_state, availability_state AS to_state,
             count(*) AS steps
      FROM {{readings}} WHERE is_step GROUP BY ALL)
