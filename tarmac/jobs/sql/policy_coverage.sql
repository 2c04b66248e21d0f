-- Protected mart tables, dangling bindings and unbound policies.
WITH marts(table_name) AS (VALUES ('DIM_AIRPORTS'), ('DIM_PASSENGERS'), ('FACT_FLIGHTS')),
live AS (SELECT DISTINCT upper(trim(b.table_name)) AS table_name FROM policy_bindings b
         WHERE b.policy_name IN (SELECT policy_name FROM row_policies WHERE policy_database = 'FLIGHTS_DW'))
SELECT 'table' AS kind, m.table_name, CAST(NULL AS VARCHAR) AS policy_name, m.table_name IN (SELECT table_name FROM live) AS protected
FROM marts m
UNION ALL
SELECT 'dangling_binding', b.table_name, b.policy_name, CAST(NULL AS BOOLEAN)
FROM policy_bindings b WHERE b.policy_name NOT IN (SELECT policy_name FROM row_policies)
UNION ALL
SELECT 'unbound_policy', CAST(NULL AS VARCHAR), p.policy_name, CAST(NULL AS BOOLEAN)
FROM row_policies p WHERE p.policy_database = 'FLIGHTS_DW' AND p.policy_name NOT IN (SELECT policy_name FROM policy_bindings)
