WITH winners AS (
    FROM (FROM {{accepted_hours}} UNION ALL BY NAME FROM weather_hours)
    QUALIFY row_number() OVER (PARTITION BY city, observed_at
                               ORDER BY landing_id DESC NULLS LAST, position DESC) = 1)
FROM {{with_indicators(winners)}}
