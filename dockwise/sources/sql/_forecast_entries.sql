WITH zipped AS (
    SELECT landing_id, city, extracted_at, unnest(range(entries))::integer AS position,
           unnest(times) AS moment, unnest(temperatures) AS temperature,
           unnest(amounts) AS amount, unnest(codes) AS code
    FROM {{forecast_shapes}}
    WHERE verdict = 'ok' AND city IN (SELECT city FROM cities))
SELECT landing_id, position, city, {{json_text(moment)}} AS observed_at,
       if({{is_number(temperature)}}, try_cast(temperature AS double), NULL) AS temperature_c,
       if({{is_number(amount)}}, try_cast(amount AS double), NULL) AS precipitation_mm,
       if({{is_number(code)}} AND try_cast(code AS double) % 1 = 0, try_cast(code AS integer), NULL)
           AS weather_code,
       extracted_at
FROM zipped
