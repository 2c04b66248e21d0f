-- Failed rows per data-quality check on the marts.
SELECT 'dim_airports' AS table_name, 'null_codes' AS check_name, count(*) AS total_rows,
       CAST(coalesce(sum(CASE WHEN airport_code IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS failed_rows FROM stg_airports
UNION ALL
SELECT 'dim_airports', 'invalid_continents', count(*),
       CAST(coalesce(sum(CASE WHEN continent_code IS NOT NULL AND continent_code NOT IN ('ASIA','NAM','EU','AF','OC','SAM')
                              THEN 1 ELSE 0 END), 0) AS BIGINT) FROM stg_airports
UNION ALL
SELECT 'fact_flights', 'null_dates', count(*),
       CAST(coalesce(sum(CASE WHEN departure_date IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) FROM fact_rows
UNION ALL
SELECT 'dim_passengers', 'negative_ages', count(*),
       CAST(coalesce(sum(CASE WHEN age < 0 THEN 1 ELSE 0 END), 0) AS BIGINT) FROM stg_passengers
