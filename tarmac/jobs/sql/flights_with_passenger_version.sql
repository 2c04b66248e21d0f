-- Staged flights with the passenger version valid at departure (00:00 of the departure date).
SELECT f.passenger_id, f.departure_date, f.arrival_airport_code, f.flight_status,
       v.first_name, v.last_name, v.nationality, v._valid_from
FROM stg_flights f
LEFT JOIN passenger_versions v
  ON v.passenger_id = f.passenger_id AND v._valid_from <= CAST(f.departure_date AS TIMESTAMP)
 AND (v._valid_to IS NULL OR CAST(f.departure_date AS TIMESTAMP) < v._valid_to)
