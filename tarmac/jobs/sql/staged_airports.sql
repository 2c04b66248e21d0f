-- Distinct cleaned airport records.
SELECT airport_code, airport_name, country_code, country_name, continent_code, continent_name FROM stg_airports
