SELECT *, row_number() OVER (ORDER BY city, observed_at) AS position
FROM {{incoming_hours}}
