-- Rows loaded into each mart by a full reload.
SELECT 'dim_passengers' AS table_name, count(*) AS rows_affected FROM stg_passengers
UNION ALL SELECT 'dim_airports', count(*) FROM stg_airports
UNION ALL SELECT 'fact_flights', count(*) FROM fact_rows
