-- The warehouse database's row policies with their bindings.
SELECT p.policy_name, p.policy_schema, p.signature, b.table_name, b.column_names
FROM row_policies p JOIN policy_bindings b ON p.policy_name = b.policy_name
WHERE p.policy_database = 'FLIGHTS_DW'
