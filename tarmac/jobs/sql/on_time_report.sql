-- The ten busiest airports by name and country, with on-time and delayed counts.
SELECT airport_name, country_name, count(*) AS total_flights,
       CAST(sum(CASE WHEN flight_status = 'On Time' THEN 1 ELSE 0 END) AS BIGINT) AS on_time,
       CAST(sum(CASE WHEN flight_status = 'Delayed' THEN 1 ELSE 0 END) AS BIGINT) AS delayed,
       CASE WHEN count(*) > 0 THEN ((2000 * sum(CASE WHEN flight_status = 'On Time' THEN 1 ELSE 0 END) + count(*))
            // (2 * count(*))) / 10.0 END AS on_time_pct
FROM fact_rows
GROUP BY airport_name, country_name
ORDER BY total_flights DESC, airport_name ASC NULLS LAST, country_name ASC NULLS LAST
LIMIT 10
