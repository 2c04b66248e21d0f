WITH q AS (SELECT * FROM query_history WHERE database_name = 'FLIGHTS_DW' AND start_time >= TIMESTAMP '2024-06-01'),
flagged AS (SELECT *, CASE WHEN start_time <= lag(start_time) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
            FROM q WINDOW w AS (PARTITION BY user_name ORDER BY start_time, query_id)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_name ORDER BY start_time, query_id) AS session FROM flagged)
SELECT user_name, min(start_time), max(start_time), count(*), count(*) FILTER (WHERE execution_status IN ('FAIL', 'INCIDENT')),
       count(DISTINCT role_name), count(DISTINCT (schema_name, table_name)) FILTER (WHERE table_name IS NOT NULL), coalesce(sum(bytes_scanned), 0)::BIGINT
FROM numbered GROUP BY user_name, session
