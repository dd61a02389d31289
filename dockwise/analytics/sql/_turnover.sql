SELECT *
FROM (SELECT city, observed_at, sum(abs(change))::double / count(*) AS turnover
      FROM {{known_readings}} WHERE is_step GROUP BY ALL)
JOIN {{with_indicators(weather_hours)}} USING (city, observed_at)
