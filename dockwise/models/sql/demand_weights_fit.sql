WITH moments AS (
    SELECT city, count(*) AS hours, avg(c) AS mean_c, avg(r) AS mean_r, avg(turnover) AS mean_y,
           var_pop(c) AS cc, var_pop(r) AS rr, covar_pop(c, r) AS cr,
           covar_pop(c, turnover) AS cy, covar_pop(r, turnover) AS ry,
           count(DISTINCT c) = 2 AND count(DISTINCT (c, r)) > 2 AS is_unique
    FROM (SELECT *, (hour IN (7, 8, 9, 16, 17, 18))::integer AS c,
                 least(precipitation_mm, 55 / 12) AS r
          FROM {{turnover}})
    GROUP BY city),
slopes AS (
    SELECT *, if(is_unique, (cy * rr - ry * cr) / (cc * rr - cr * cr), NULL) AS commute_effect,
           if(is_unique, (ry * cc - cy * cr) / (cc * rr - cr * cr), NULL) AS rain_effect
    FROM moments)
SELECT city, hours, mean_y - commute_effect * mean_c - rain_effect * mean_r AS base,
       commute_effect, rain_effect
FROM slopes
