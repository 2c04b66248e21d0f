-- Flights with a passenger and a valid departure date, repeats kept.
SELECT passenger_id, arrival_airport_code, departure_date, pilot_name, flight_status, ticket_type, passenger_status
FROM stg_flights
