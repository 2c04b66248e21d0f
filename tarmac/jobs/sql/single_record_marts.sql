WITH p AS (SELECT DISTINCT ON (passenger_id) * EXCLUDE (n) FROM (
             SELECT clean_passenger_id AS passenger_id, clean_first_name AS first_name, clean_last_name AS last_name, clean_gender AS gender,
                    clean_age AS age, clean_nationality AS nationality, count(*) AS n
             FROM cleaned_records WHERE clean_passenger_id IS NOT NULL GROUP BY ALL)
           ORDER BY passenger_id, n DESC, first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST, age NULLS FIRST, nationality NULLS FIRST),
a AS (SELECT DISTINCT ON (airport_code) * EXCLUDE (n) FROM (
        SELECT clean_airport_code AS airport_code, clean_airport_name AS airport_name, clean_country_code AS country_code, clean_country_name AS country_name,
               clean_continent_code AS continent_code, clean_continent_name AS continent_name, count(*) AS n
        FROM cleaned_records WHERE clean_airport_code IS NOT NULL GROUP BY ALL)
      ORDER BY airport_code, n DESC, airport_name NULLS FIRST, country_code NULLS FIRST, country_name NULLS FIRST, continent_code NULLS FIRST, continent_name NULLS FIRST)
SELECT p.*, a.*, departure_date, pilot_name, flight_status, ticket_type, passenger_status
FROM stg_flights f JOIN p ON p.passenger_id = f.passenger_id JOIN a ON a.airport_code = f.arrival_airport_code
