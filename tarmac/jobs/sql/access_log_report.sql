-- Successful warehouse queries since 30 days before the fixed clock, newest first.
SELECT query_id, user_name, role_name, database_name, schema_name, table_name, query_text, start_time, end_time,
       total_elapsed_time, rows_produced, bytes_scanned
FROM query_history
WHERE database_name = 'FLIGHTS_DW' AND execution_status = 'SUCCESS' AND start_time >= TIMESTAMP '2024-06-01 00:00:00'
ORDER BY start_time DESC
