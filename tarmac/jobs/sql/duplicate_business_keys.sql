-- Business keys held by more than one staged row.
SELECT 'dim_passengers' AS table_name, passenger_id AS key_value, count(*) AS rows
FROM stg_passengers GROUP BY passenger_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_airports', airport_code, count(*) FROM stg_airports GROUP BY airport_code HAVING count(*) > 1
