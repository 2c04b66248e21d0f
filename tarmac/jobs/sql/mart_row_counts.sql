-- Row counts of the three marts the raw rows produce, and of the raw table.
SELECT 'dim_passengers' AS table_name, count(*) AS row_count FROM stg_passengers
UNION ALL SELECT 'dim_airports', count(*) FROM stg_airports
UNION ALL SELECT 'fact_flights', count(*) FROM fact_rows
UNION ALL SELECT 'raw_flights', count(*) FROM flight_records
