-- Runs, failures, rows loaded and durations per pipeline and table.
SELECT pipeline_name, table_name, count(*) AS runs,
       CAST(sum(CASE WHEN status = 'FAILED' THEN 1 ELSE 0 END) AS BIGINT) AS failures,
       CAST(coalesce(sum(CASE WHEN status = 'SUCCESS' THEN rows_affected END), 0) AS BIGINT) AS rows_loaded,
       avg(execution_time_sec) AS avg_seconds, max(execution_time_sec) AS max_seconds,
       max(CASE WHEN status = 'SUCCESS' THEN started_at END) AS last_success
FROM load_log GROUP BY 1, 2
