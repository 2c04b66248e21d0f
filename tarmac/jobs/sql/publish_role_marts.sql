WITH roles AS (SELECT role_name, bool_or(all_continents) AS everything, list(continent_code) AS codes FROM role_scopes GROUP BY role_name),
a AS (SELECT *, row_number() OVER () AS airport_key FROM stg_airports),
p AS (SELECT *, row_number() OVER () AS passenger_key FROM stg_passengers),
f AS (SELECT passenger_key, airport_key, continent_code FROM stg_flights s
      JOIN p ON p.passenger_id = s.passenger_id JOIN a ON a.airport_code = s.arrival_airport_code)
SELECT role_name, 'dim_airports', (SELECT count(*) FROM a WHERE everything OR list_contains(codes, continent_code)) FROM roles
UNION ALL
SELECT role_name, 'fact_flights', (SELECT count(*) FROM f WHERE everything OR list_contains(codes, continent_code)) FROM roles
UNION ALL
SELECT role_name, 'dim_passengers', CASE WHEN everything THEN (SELECT count(*) FROM p)
  ELSE (SELECT count(DISTINCT passenger_key) FROM f WHERE list_contains(codes, continent_code)) END FROM roles
