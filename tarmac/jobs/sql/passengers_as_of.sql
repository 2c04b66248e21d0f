-- Each passenger's version valid at 2024-04-01 00:00:00.
SELECT passenger_id, first_name, last_name, gender, age, nationality, _valid_from
FROM passenger_versions
WHERE _valid_from <= TIMESTAMP '2024-04-01 00:00:00'
  AND (_valid_to IS NULL OR TIMESTAMP '2024-04-01 00:00:00' < _valid_to)
