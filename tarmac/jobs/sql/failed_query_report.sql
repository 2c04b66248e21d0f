-- Failed queries per day and user, any database.
SELECT CAST(start_time AS DATE) AS day, user_name, count(*) AS failures, count(DISTINCT database_name) AS databases
FROM query_history WHERE execution_status IN ('FAIL', 'INCIDENT')
GROUP BY 1, 2
