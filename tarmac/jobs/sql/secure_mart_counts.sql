-- Row counts of the marts as ROLE_JAPAN sees them: passengers unfiltered, airports by
-- the continent policy, fact rows of visible airports.
WITH visible AS (
  SELECT * FROM stg_airports a
  WHERE EXISTS (SELECT 1 FROM role_scopes s WHERE s.role_name = 'ROLE_JAPAN'
                AND (s.all_continents OR s.continent_code = a.continent_code)))
SELECT 'dim_passengers' AS table_name, count(*) AS row_count FROM stg_passengers
UNION ALL SELECT 'dim_airports', count(*) FROM visible
UNION ALL SELECT 'fact_flights', count(*) FROM fact_rows f
  WHERE EXISTS (SELECT 1 FROM role_scopes s WHERE s.role_name = 'ROLE_JAPAN'
                AND (s.all_continents OR s.continent_code = f.continent_code))
