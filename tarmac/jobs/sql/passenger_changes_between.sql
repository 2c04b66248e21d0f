-- Passengers inserted, deleted or updated between the snapshots at 2024-03-01 and 2024-06-01.
WITH b AS (SELECT * FROM passenger_versions WHERE _valid_from <= TIMESTAMP '2024-03-01 00:00:00'
           AND (_valid_to IS NULL OR TIMESTAMP '2024-03-01 00:00:00' < _valid_to)),
a AS (SELECT * FROM passenger_versions WHERE _valid_from <= TIMESTAMP '2024-06-01 00:00:00'
      AND (_valid_to IS NULL OR TIMESTAMP '2024-06-01 00:00:00' < _valid_to))
SELECT coalesce(a.passenger_id, b.passenger_id) AS passenger_id,
       CASE WHEN b.passenger_id IS NULL THEN 'INSERT' WHEN a.passenger_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS action,
       CASE WHEN a.passenger_id IS NULL THEN b.first_name ELSE a.first_name END AS first_name,
       CASE WHEN a.passenger_id IS NULL THEN b.last_name ELSE a.last_name END AS last_name,
       CASE WHEN a.passenger_id IS NULL THEN b.gender ELSE a.gender END AS gender,
       CASE WHEN a.passenger_id IS NULL THEN b.age ELSE a.age END AS age,
       CASE WHEN a.passenger_id IS NULL THEN b.nationality ELSE a.nationality END AS nationality
FROM a FULL OUTER JOIN b ON a.passenger_id = b.passenger_id
WHERE a.passenger_id IS NULL OR b.passenger_id IS NULL
   OR a.first_name IS DISTINCT FROM b.first_name OR a.last_name IS DISTINCT FROM b.last_name
   OR a.gender IS DISTINCT FROM b.gender OR a.age IS DISTINCT FROM b.age OR a.nationality IS DISTINCT FROM b.nationality
