-- On-time performance per departure month.
SELECT strftime(departure_date, '%Y-%m') AS month, count(*) AS flights,
       CAST(sum(CASE WHEN flight_status = 'On Time' THEN 1 ELSE 0 END) AS BIGINT) AS on_time,
       ((2000 * sum(CASE WHEN flight_status = 'On Time' THEN 1 ELSE 0 END) + count(*)) // (2 * count(*))) / 10.0 AS on_time_pct
FROM fact_rows GROUP BY 1
