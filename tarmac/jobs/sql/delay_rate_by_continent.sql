-- Delay and cancellation rates per destination continent.
SELECT continent_code, count(*) AS flights,
       CAST(sum(CASE WHEN flight_status = 'Delayed' THEN 1 ELSE 0 END) AS BIGINT) AS delayed,
       CAST(sum(CASE WHEN flight_status = 'Cancelled' THEN 1 ELSE 0 END) AS BIGINT) AS cancelled,
       ((2000 * sum(CASE WHEN flight_status = 'Delayed' THEN 1 ELSE 0 END) + count(*)) // (2 * count(*))) / 10.0 AS delayed_pct,
       ((2000 * sum(CASE WHEN flight_status = 'Cancelled' THEN 1 ELSE 0 END) + count(*)) // (2 * count(*))) / 10.0 AS cancelled_pct
FROM fact_rows GROUP BY continent_code
