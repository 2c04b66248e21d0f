-- Airport rows each role (and PUBLIC) can see, per continent code.
WITH roles AS (SELECT DISTINCT role_name FROM role_scopes UNION SELECT 'PUBLIC')
SELECT r.role_name, a.continent_code, count(*) AS visible_airports
FROM roles r JOIN stg_airports a
  ON EXISTS (SELECT 1 FROM role_scopes s WHERE s.role_name = r.role_name
             AND (s.all_continents OR s.continent_code = a.continent_code))
GROUP BY r.role_name, a.continent_code
