-- Each delivery's verdict, and its flights paired with passenger and airport rows of published deliveries only.
WITH counts AS (SELECT _source_file, _loaded_at, count(*) AS raw_rows FROM flight_records GROUP BY ALL),
staged AS (SELECT _source_file, _loaded_at, count(*) AS staged_rows FROM stg_flights GROUP BY ALL),
verdicts AS (SELECT c.*, coalesce(staged_rows, 0) AS staged_rows, 10 * (raw_rows - coalesce(staged_rows, 0)) <= raw_rows AS published
  FROM counts c LEFT JOIN staged USING (_source_file, _loaded_at)),
good AS (SELECT r.* FROM (SELECT *, row_number() OVER () AS i FROM flight_records) r JOIN verdicts v USING (_source_file, _loaded_at) WHERE published),
people AS (SELECT id, count(*) AS n FROM (SELECT DISTINCT (CASE WHEN trim(passenger_id) IN ('', 'NULL', 'null', 'N/A') THEN NULL ELSE trim(passenger_id) END) AS id, (CASE WHEN trim(first_name) IN ('', 'NULL', 'null', 'N/A') THEN NULL ELSE trim(first_name) END) AS a, (CASE WHEN trim(last_name) IN ('', 'NULL', 'null', 'N/A') THEN NULL ELSE trim(last_name) END) AS b, upper((CASE WHEN trim(gender) IN ('', 'NULL', 'null', 'N/A') THEN NULL ELSE trim(gender) END)) AS c, (CASE WHEN regexp_full_match(trim((CASE WHEN trim(age) IN ('', 'NULL', 'null', 'N/A') THEN NULL ELSE trim(age) END)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(trim((CASE WHEN trim(age) IN ('', 'NULL', 'null', 'N/A') THEN NULL ELSE trim(age) END)) AS DECIMAL(38,0)) AS BIGINT) END) AS d, (CASE WHEN trim(nationality) IN ('', 'NULL', 'null', 'N/A') THEN NULL ELSE trim(nationality) END) AS e FROM good) GROUP BY id),
places AS (SELECT code, count(*) AS n FROM (SELECT DISTINCT (CASE WHEN trim(arrival_airport) IN ('', 'NULL', 'null', 'N/A') THEN NULL ELSE trim(arrival_airport) END) AS code, (CASE WHEN trim(airport_name) IN ('', 'NULL', 'null', 'N/A') THEN NULL ELSE trim(airport_name) END) AS a, upper((CASE WHEN trim(airport_country_code) IN ('', 'NULL', 'null', 'N/A') THEN NULL ELSE trim(airport_country_code) END)) AS b, (CASE WHEN trim(country_name) IN ('', 'NULL', 'null', 'N/A') THEN NULL ELSE trim(country_name) END) AS c, upper((CASE WHEN trim(airport_continent) IN ('', 'NULL', 'null', 'N/A') THEN NULL ELSE trim(airport_continent) END)) AS d, (CASE WHEN trim(continents) IN ('', 'NULL', 'null', 'N/A') THEN NULL ELSE trim(continents) END) AS e FROM good) GROUP BY code),
facts AS (SELECT _source_file, _loaded_at, sum(people.n * places.n) AS fact_rows FROM stg_flights f
  JOIN verdicts v USING (_source_file, _loaded_at) JOIN people ON id = passenger_id JOIN places ON code = arrival_airport_code WHERE published GROUP BY ALL)
SELECT _source_file, _loaded_at, raw_rows, staged_rows, published, coalesce(fact_rows, 0)::BIGINT AS fact_rows FROM verdicts LEFT JOIN facts USING (_source_file, _loaded_at)
