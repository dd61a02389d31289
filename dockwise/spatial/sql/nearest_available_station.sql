WITH placed AS (
    SELECT *, is_renting AND available_bikes > 0 AS offers FROM {{live}} WHERE {{is_mappable}})
SELECT a.network, a.station_id, b.station_id AS nearest_station_id,
       if(b.offers, {{distance}}, NULL) AS distance_m, b.available_bikes AS nearest_bikes
FROM placed a
LEFT JOIN placed b ON a.network = b.network AND b.offers AND {{distance}} <= 1000
WHERE NOT a.offers
QUALIFY row_number() OVER (PARTITION BY a.network, a.station_id
                           ORDER BY distance_m, b.station_id) = 1
