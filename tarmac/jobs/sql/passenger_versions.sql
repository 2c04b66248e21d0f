-- Versions of the passenger dimension built from the change records (without keys).
SELECT passenger_id, first_name, last_name, gender, age, nationality, _valid_from, _valid_to,
       _valid_to IS NULL AS _is_current
FROM passenger_versions
