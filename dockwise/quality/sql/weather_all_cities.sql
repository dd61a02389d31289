SELECT city, coalesce(landed, 0) AS documents, documents - coalesce(accepted, 0) AS rejected,
       first_hour, last_hour
FROM cities
LEFT JOIN (SELECT city, count(DISTINCT landing_id) AS landed FROM weather_feeds GROUP BY city)
    USING (city)
LEFT JOIN (SELECT city, count(DISTINCT landing_id) AS accepted,
                  min(observed_at) AS first_hour, max(observed_at) AS last_hour
           FROM {{accepted_hours}} GROUP BY city) USING (city)
