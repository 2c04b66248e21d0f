-- Nulls, null tokens, padded values and distinct cleaned values per raw text column.
WITH long AS (
  SELECT 'row_number' AS column_name, row_number AS value FROM flight_records
  UNION ALL SELECT 'passenger_id' AS column_name, passenger_id AS value FROM flight_records
  UNION ALL SELECT 'first_name' AS column_name, first_name AS value FROM flight_records
  UNION ALL SELECT 'last_name' AS column_name, last_name AS value FROM flight_records
  UNION ALL SELECT 'gender' AS column_name, gender AS value FROM flight_records
  UNION ALL SELECT 'age' AS column_name, age AS value FROM flight_records
  UNION ALL SELECT 'nationality' AS column_name, nationality AS value FROM flight_records
  UNION ALL SELECT 'airport_name' AS column_name, airport_name AS value FROM flight_records
  UNION ALL SELECT 'airport_country_code' AS column_name, airport_country_code AS value FROM flight_records
  UNION ALL SELECT 'country_name' AS column_name, country_name AS value FROM flight_records
  UNION ALL SELECT 'airport_continent' AS column_name, airport_continent AS value FROM flight_records
  UNION ALL SELECT 'continents' AS column_name, continents AS value FROM flight_records
  UNION ALL SELECT 'departure_date' AS column_name, departure_date AS value FROM flight_records
  UNION ALL SELECT 'arrival_airport' AS column_name, arrival_airport AS value FROM flight_records
  UNION ALL SELECT 'pilot_name' AS column_name, pilot_name AS value FROM flight_records
  UNION ALL SELECT 'flight_status' AS column_name, flight_status AS value FROM flight_records
  UNION ALL SELECT 'ticket_type' AS column_name, ticket_type AS value FROM flight_records
  UNION ALL SELECT 'passenger_status' AS column_name, passenger_status AS value FROM flight_records)
SELECT column_name, count(*) AS rows,
       CAST(sum(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS nulls,
       CAST(sum(CASE WHEN trim(value) IN ('', 'NULL', 'null', 'N/A') THEN 1 ELSE 0 END) AS BIGINT) AS tokens,
       CAST(sum(CASE WHEN value LIKE ' %' OR value LIKE '% ' THEN 1 ELSE 0 END) AS BIGINT) AS padded,
       count(DISTINCT CASE WHEN trim(value) IN ('', 'NULL', 'null', 'N/A') THEN NULL ELSE trim(value) END) AS distinct_clean
FROM long GROUP BY column_name
