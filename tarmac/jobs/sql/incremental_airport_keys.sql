-- Airport rows keyed in order of first load, then their columns (nulls first).
SELECT row_number() OVER (ORDER BY first_load, airport_code NULLS FIRST, airport_name NULLS FIRST,
                          country_code NULLS FIRST, country_name NULLS FIRST, continent_code NULLS FIRST,
                          continent_name NULLS FIRST) AS airport_key,
       airport_code, airport_name, country_code, country_name, continent_code, continent_name, first_load
FROM (SELECT airport_code, airport_name, country_code, country_name, continent_code, continent_name,
             min(_loaded_at) AS first_load
      FROM (SELECT (CASE WHEN trim(arrival_airport) IN ('', 'NULL', 'null', 'N/A') THEN NULL ELSE trim(arrival_airport) END) AS airport_code,
                   (CASE WHEN trim(airport_name) IN ('', 'NULL', 'null', 'N/A') THEN NULL ELSE trim(airport_name) END) AS airport_name,
                   upper(CASE WHEN trim(airport_country_code) IN ('', 'NULL', 'null', 'N/A') THEN NULL ELSE trim(airport_country_code) END) AS country_code,
                   (CASE WHEN trim(country_name) IN ('', 'NULL', 'null', 'N/A') THEN NULL ELSE trim(country_name) END) AS country_name,
                   upper(CASE WHEN trim(airport_continent) IN ('', 'NULL', 'null', 'N/A') THEN NULL ELSE trim(airport_continent) END) AS continent_code,
                   (CASE WHEN trim(continents) IN ('', 'NULL', 'null', 'N/A') THEN NULL ELSE trim(continents) END) AS continent_name,
                   _loaded_at
            FROM flight_records) s
      WHERE airport_code IS NOT NULL
      GROUP BY ALL) g
