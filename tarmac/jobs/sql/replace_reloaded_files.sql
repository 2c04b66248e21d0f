SELECT passenger_id, arrival_airport_code, departure_date, pilot_name, flight_status, ticket_type, passenger_status, _source_file, _loaded_at
FROM stg_flights
WHERE (_source_file, _loaded_at) IN (SELECT (_source_file, max(_loaded_at)) FROM flight_records GROUP BY _source_file)
