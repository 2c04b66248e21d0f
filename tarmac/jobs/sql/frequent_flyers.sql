-- The twenty passenger ids with most flights, their airports and date span.
SELECT passenger_id, count(*) AS flights, count(DISTINCT airport_code) AS airports,
       min(departure_date) AS first_departure, max(departure_date) AS last_departure
FROM fact_rows GROUP BY passenger_id ORDER BY flights DESC, passenger_id ASC LIMIT 20
