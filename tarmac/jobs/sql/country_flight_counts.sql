-- Flights and distinct passengers per continent and country, per continent and overall.
SELECT CASE grouping(continent_code, country_code) WHEN 0 THEN 'country' WHEN 1 THEN 'continent' ELSE 'all' END AS level,
       continent_code, country_code, count(*) AS flights, count(DISTINCT passenger_id) AS passengers
FROM fact_rows GROUP BY ROLLUP (continent_code, country_code)
