-- Verification of the continent policy over the airport dimension.
WITH v AS (
  SELECT a.continent_code,
         EXISTS (SELECT 1 FROM role_scopes s WHERE s.role_name = 'ROLE_JAPAN' AND (s.all_continents OR s.continent_code = a.continent_code)) AS jp,
         EXISTS (SELECT 1 FROM role_scopes s WHERE s.role_name = 'ROLE_USA' AND (s.all_continents OR s.continent_code = a.continent_code)) AS us,
         EXISTS (SELECT 1 FROM role_scopes s WHERE s.role_name = 'ACCOUNTADMIN' AND (s.all_continents OR s.continent_code = a.continent_code)) AS ad
  FROM stg_airports a),
c AS (
  SELECT CAST(sum(CASE WHEN jp THEN 1 ELSE 0 END) AS BIGINT) AS japan_count,
         CAST(sum(CASE WHEN us THEN 1 ELSE 0 END) AS BIGINT) AS usa_count,
         CAST(sum(CASE WHEN ad THEN 1 ELSE 0 END) AS BIGINT) AS admin_count,
         count(*) AS expected_total,
         CAST(sum(CASE WHEN jp AND continent_code IS DISTINCT FROM 'ASIA' THEN 1 ELSE 0 END)
            + sum(CASE WHEN us AND continent_code IS DISTINCT FROM 'NAM' THEN 1 ELSE 0 END) AS BIGINT) AS leaks
  FROM v)
SELECT japan_count > 0 AND usa_count > 0 AND admin_count = expected_total AND leaks = 0 AS passed,
       japan_count, usa_count, admin_count, expected_total, leaks,
       CASE WHEN japan_count > 0 AND usa_count > 0 AND admin_count = expected_total AND leaks = 0
            THEN 'RLS VERIFICATION PASSED: Japan=' ELSE 'RLS VERIFICATION FAILED: Japan=' END
       || japan_count || ', USA=' || usa_count || ', Admin=' || admin_count AS message
FROM c
