-- Successful reads per normalised (schema, table) in the audit window.
SELECT upper(trim(schema_name)) AS schema_name, upper(trim(table_name)) AS table_name, count(*) AS queries,
       count(DISTINCT user_name) AS users, count(DISTINCT upper(role_name)) AS roles, max(start_time) AS last_access
FROM query_history
WHERE database_name = 'FLIGHTS_DW' AND execution_status = 'SUCCESS' AND start_time >= TIMESTAMP '2024-06-01 00:00:00'
  AND table_name IS NOT NULL
GROUP BY 1, 2
