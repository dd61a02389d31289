WITH texts AS (
    SELECT network,
           unnest(['capacity', 'available_bikes', 'available_ebikes', 'available_docks'])
               AS column_name,
           unnest([capacity, available_bikes, available_ebikes, available_docks]) AS sent
    FROM station_records),
numbers AS (
    SELECT *, {{decimal(sent)}} AS number, try_cast(trunc(number) AS integer) AS whole FROM texts)
SELECT network, column_name, count(*) AS records, count(*) FILTER (sent IS NULL) AS missing,
       count(sent) FILTER (whole IS NULL) AS junk, count(*) FILTER (whole != number) AS cut,
       count(*) FILTER (whole < 0) AS negative
FROM numbers
GROUP BY ALL
