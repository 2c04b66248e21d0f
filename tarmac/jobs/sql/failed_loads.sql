-- Failed load steps, most recent first.
SELECT log_id, pipeline_name, layer, table_name, error_message, started_at, finished_at
FROM load_log WHERE status = 'FAILED' ORDER BY started_at DESC, log_id ASC
