-- Distinct cleaned passenger records.
SELECT passenger_id, first_name, last_name, gender, age, nationality FROM stg_passengers
