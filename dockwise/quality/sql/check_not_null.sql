WITH counts AS (
    SELECT 'weather_records' AS table_name, count(*) AS row_count,
           count(COLUMNS('^(city|observed_at|weather_code|extracted_at)$')),
           count(if(NOT isnan(COLUMNS('^(temperature_c|precipitation_mm)$')), 1, NULL))
    FROM weather_records
    UNION ALL BY NAME
    SELECT 'station_records' AS table_name, count(*) AS row_count,
           count(COLUMNS('^(network|city|station_id|station_name|snapshot_at)$')),
           count(if(NOT isnan(COLUMNS('^(latitude|longitude)$')), 1, NULL))
    FROM station_records
    UNION ALL BY NAME
    SELECT 'weather_hours' AS table_name, count(*) AS row_count,
           count(COLUMNS('^(city|observed_at)$'))
    FROM weather_hours)
SELECT table_name, column_name, row_count, row_count - filled AS null_count,
       filled = row_count AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count))
      INTO NAME column_name VALUE filled)
