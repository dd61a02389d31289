SELECT city, count(*) AS hours, avg(estimated_mobility_demand) AS avg_demand,
       avg(turnover) AS avg_turnover,
       if(count(DISTINCT estimated_mobility_demand) > 1 AND count(DISTINCT turnover) > 1,
          corr(estimated_mobility_demand, turnover), NULL) AS correlation
FROM {{turnover}}
GROUP BY city
