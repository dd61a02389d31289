SELECT city, observed_at::date AS forecast_date,
       round_even(avg(estimated_mobility_demand), 0) AS avg_demand_signal,
       round(sum(precipitation_mm::decimal(28, 6)), 1)::double AS precipitation_mm,
       count(*) FILTER (is_rainy) AS rainy_hours, count(*) AS hours
FROM $1
GROUP BY city, forecast_date
