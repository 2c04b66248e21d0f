-- Each successful load against the previous successful load of the same table.
SELECT log_id, pipeline_name, table_name, started_at, rows_affected, previous_rows,
       rows_affected - previous_rows AS change,
       coalesce(previous_rows > 0 AND rows_affected < previous_rows * 0.5, false) AS dropped
FROM (SELECT *, lag(rows_affected) OVER (PARTITION BY pipeline_name, table_name ORDER BY started_at, log_id) AS previous_rows
      FROM load_log WHERE status = 'SUCCESS') s
