-- Pilots with at least 100 flights ranked by on-time share (competition ranking).
SELECT pilot_name, flights, on_time, on_time_pct, rank() OVER (ORDER BY on_time_pct DESC) AS rank
FROM (
  SELECT pilot_name, count(*) AS flights,
         CAST(sum(CASE WHEN flight_status = 'On Time' THEN 1 ELSE 0 END) AS BIGINT) AS on_time,
         ((2000 * sum(CASE WHEN flight_status = 'On Time' THEN 1 ELSE 0 END) + count(*)) // (2 * count(*))) / 10.0 AS on_time_pct
  FROM fact_rows WHERE pilot_name IS NOT NULL GROUP BY pilot_name HAVING count(*) >= 100) s
