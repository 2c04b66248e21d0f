-- Rows a file's latest load added or removed compared with its earliest load.
WITH loads AS (SELECT _source_file, min(_loaded_at) AS first_load, max(_loaded_at) AS last_load
               FROM flight_records GROUP BY 1 HAVING min(_loaded_at) < max(_loaded_at)),
tagged AS (SELECT r.*, CASE WHEN r._loaded_at = l.first_load THEN -1 ELSE 1 END AS side
           FROM flight_records r JOIN loads l ON r._source_file = l._source_file
           WHERE r._loaded_at = l.first_load OR r._loaded_at = l.last_load),
net AS (SELECT _source_file, row_number, passenger_id, first_name, last_name, gender, age, nationality, airport_name,
               airport_country_code, country_name, airport_continent, continents, departure_date, arrival_airport,
               pilot_name, flight_status, ticket_type, passenger_status, sum(side) AS n
        FROM tagged GROUP BY ALL HAVING sum(side) <> 0)
SELECT _source_file, CASE WHEN n > 0 THEN 'INSERT' ELSE 'DELETE' END AS action, row_number, passenger_id, first_name,
       last_name, gender,
       CASE WHEN regexp_full_match(trim(age), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(TRY_CAST(trim(age) AS DECIMAL(38,0)) AS BIGINT) END AS age,
       nationality, airport_name, airport_country_code, country_name, airport_continent, continents, departure_date,
       arrival_airport, pilot_name, flight_status, ticket_type, passenger_status
FROM net, range(CAST(abs(n) AS BIGINT)) t(i)
