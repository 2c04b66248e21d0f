-- Warehouse query activity per role in the audit window.
SELECT role_name, count(*) AS queries,
       CAST(sum(CASE WHEN execution_status = 'SUCCESS' THEN 1 ELSE 0 END) AS BIGINT) AS succeeded,
       CAST(sum(CASE WHEN execution_status IN ('FAIL', 'INCIDENT') THEN 1 ELSE 0 END) AS BIGINT) AS failed,
       count(DISTINCT user_name) AS users, CAST(coalesce(sum(bytes_scanned), 0) AS BIGINT) AS bytes_scanned
FROM query_history
WHERE database_name = 'FLIGHTS_DW' AND start_time >= TIMESTAMP '2024-06-01 00:00:00'
GROUP BY role_name
