-- The ten pilots with most flights and their on-time share.
SELECT pilot_name, count(*) AS flights,
       CAST(sum(CASE WHEN flight_status = 'On Time' THEN 1 ELSE 0 END) AS BIGINT) AS on_time,
       ((2000 * sum(CASE WHEN flight_status = 'On Time' THEN 1 ELSE 0 END) + count(*)) // (2 * count(*))) / 10.0 AS on_time_pct
FROM fact_rows WHERE pilot_name IS NOT NULL
GROUP BY pilot_name ORDER BY flights DESC, pilot_name ASC LIMIT 10
