-- The ten users scanning the most bytes in successful warehouse queries of the window.
SELECT user_name, CAST(coalesce(sum(bytes_scanned), 0) AS BIGINT) AS bytes_scanned, count(*) AS queries,
       max(total_elapsed_time) AS longest_ms
FROM query_history
WHERE database_name = 'FLIGHTS_DW' AND execution_status = 'SUCCESS' AND start_time >= TIMESTAMP '2024-06-01 00:00:00'
GROUP BY user_name ORDER BY bytes_scanned DESC, user_name ASC LIMIT 10
