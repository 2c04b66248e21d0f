-- The on-time report over the flights ROLE_JAPAN may see under the continent policy.
SELECT airport_name, country_name, count(*) AS total_flights,
       CAST(sum(CASE WHEN flight_status = 'On Time' THEN 1 ELSE 0 END) AS BIGINT) AS on_time,
       CAST(sum(CASE WHEN flight_status = 'Delayed' THEN 1 ELSE 0 END) AS BIGINT) AS delayed,
       ((2000 * sum(CASE WHEN flight_status = 'On Time' THEN 1 ELSE 0 END) + count(*)) // (2 * count(*))) / 10.0 AS on_time_pct
FROM fact_rows f
WHERE EXISTS (SELECT 1 FROM role_scopes s WHERE s.role_name = 'ROLE_JAPAN'
              AND (s.all_continents OR s.continent_code = f.continent_code))
GROUP BY airport_name, country_name
ORDER BY total_flights DESC, airport_name ASC NULLS LAST, country_name ASC NULLS LAST
LIMIT 10
