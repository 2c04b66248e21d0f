-- On-time and delayed shares per ticket type.
SELECT ticket_type, count(*) AS flights,
       CAST(sum(CASE WHEN flight_status = 'On Time' THEN 1 ELSE 0 END) AS BIGINT) AS on_time,
       CAST(sum(CASE WHEN flight_status = 'Delayed' THEN 1 ELSE 0 END) AS BIGINT) AS delayed,
       ((2000 * sum(CASE WHEN flight_status = 'On Time' THEN 1 ELSE 0 END) + count(*)) // (2 * count(*))) / 10.0 AS on_time_pct
FROM fact_rows GROUP BY ticket_type
