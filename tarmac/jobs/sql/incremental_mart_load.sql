-- Each month adds its flights paired with the dimension rows first seen by then.
WITH months AS (SELECT DISTINCT strftime(_loaded_at, '%Y-%m') AS load_month FROM flight_records),
p AS (SELECT passenger_id, min(strftime(_loaded_at, '%Y-%m')) AS since FROM (
        SELECT clean_passenger_id AS passenger_id, clean_first_name, clean_last_name, clean_gender, clean_age, clean_nationality, _loaded_at FROM cleaned_records)
      WHERE passenger_id IS NOT NULL
      GROUP BY passenger_id, clean_first_name, clean_last_name, clean_gender, clean_age, clean_nationality),
a AS (SELECT code, min(strftime(_loaded_at, '%Y-%m')) AS since FROM (
        SELECT clean_airport_code AS code, clean_airport_name, clean_country_code, clean_country_name, clean_continent_code, clean_continent_name, _loaded_at FROM cleaned_records)
      WHERE code IS NOT NULL
      GROUP BY code, clean_airport_name, clean_country_code, clean_country_name, clean_continent_code, clean_continent_name),
f AS (SELECT strftime(s._loaded_at, '%Y-%m') AS since FROM stg_flights s
      JOIN p ON p.passenger_id = s.passenger_id AND p.since <= strftime(s._loaded_at, '%Y-%m')
      JOIN a ON a.code = s.arrival_airport_code AND a.since <= strftime(s._loaded_at, '%Y-%m')),
added AS (SELECT 'dim_passengers' AS table_name, since FROM p UNION ALL SELECT 'dim_airports', since FROM a UNION ALL SELECT 'fact_flights', since FROM f),
tables AS (SELECT unnest(['dim_passengers', 'dim_airports', 'fact_flights']) AS table_name)
SELECT load_month, t.table_name, count(*) FILTER (WHERE since = load_month), count(since)
FROM months CROSS JOIN tables t LEFT JOIN added ON added.table_name = t.table_name AND since <= load_month
GROUP BY ALL
