WITH scored AS (FROM {{incoming_hours}} WHERE precipitation_mm IS NOT NULL)
SELECT * FROM {{daily_demand(scored)}}
