-- Every raw row accounted for on its way to the fact.
WITH r AS (
  SELECT count(*) AS raw_rows,
         CAST(sum(CASE WHEN pid IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS no_passenger,
         CAST(sum(CASE WHEN pid IS NOT NULL AND dep IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_date
  FROM (SELECT pid, CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                          THEN CAST(try_strptime(d, '%m/%d/%Y') AS DATE) END AS dep
        FROM (SELECT CASE WHEN trim(passenger_id) IN ('', 'NULL', 'null', 'N/A') THEN NULL ELSE trim(passenger_id) END AS pid,
                     CASE WHEN trim(departure_date) IN ('', 'NULL', 'null', 'N/A') THEN NULL ELSE trim(departure_date) END AS d
              FROM flight_records) y) x),
s AS (
  SELECT count(*) AS staged_flights,
         CAST(sum(CASE WHEN arrival_airport_code IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS no_airport,
         CAST(sum(CASE WHEN arrival_airport_code IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM fact_rows fr WHERE fr.passenger_id = f.passenger_id
                 AND fr.arrival_airport_code = f.arrival_airport_code) THEN 1 ELSE 0 END) AS BIGINT) AS unmatched
  FROM stg_flights f),
c AS (SELECT count(*) AS fact_rows FROM fact_rows)
SELECT raw_rows, no_passenger, bad_date, staged_flights, no_airport, unmatched, fact_rows,
       fact_rows - (staged_flights - no_airport - unmatched) AS fanout_extra
FROM r, s, c
