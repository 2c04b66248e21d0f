-- Warehouse queries of the window run under roles the row policy does not know.
SELECT role_name, count(*) AS queries, count(DISTINCT user_name) AS users, min(start_time) AS first_seen,
       max(start_time) AS last_seen
FROM query_history q
WHERE database_name = 'FLIGHTS_DW' AND start_time >= TIMESTAMP '2024-06-01 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM role_scopes s WHERE s.role_name = upper(trim(q.role_name)))
GROUP BY role_name
