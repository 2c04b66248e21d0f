-- The most frequent extract record per passenger against the current booking record, detail by detail.
WITH counted AS (SELECT clean_passenger_id AS id, clean_first_name AS first_name, clean_last_name AS last_name, clean_gender AS gender,
    clean_age AS age, clean_nationality AS nationality, count(*) AS n FROM cleaned_records WHERE clean_passenger_id IS NOT NULL GROUP BY ALL),
extracts AS (SELECT DISTINCT ON (id) * FROM counted ORDER BY id, n DESC, first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST, age NULLS FIRST, nationality NULLS FIRST),
booking AS (SELECT passenger_id AS id, nullif(nullif(nullif(nullif(trim(first_name), ''), 'NULL'), 'null'), 'N/A') AS first_name,
    nullif(nullif(nullif(nullif(trim(last_name), ''), 'NULL'), 'null'), 'N/A') AS last_name, upper(nullif(nullif(nullif(nullif(trim(gender), ''), 'NULL'), 'null'), 'N/A')) AS gender,
    age, nullif(nullif(nullif(nullif(trim(nationality), ''), 'NULL'), 'null'), 'N/A') AS nationality FROM passenger_versions WHERE _valid_to IS NULL),
both_known AS (SELECT e.id, e AS x, b AS y FROM extracts e JOIN booking b ON e.id = b.id)
SELECT id AS passenger_id, 'first_name' AS column_name, x.first_name AS extract_value, y.first_name AS booking_value FROM both_known WHERE x.first_name IS DISTINCT FROM y.first_name
UNION ALL SELECT id, 'last_name', x.last_name, y.last_name FROM both_known WHERE x.last_name IS DISTINCT FROM y.last_name
UNION ALL SELECT id, 'gender', x.gender, y.gender FROM both_known WHERE x.gender IS DISTINCT FROM y.gender
UNION ALL SELECT id, 'age', x.age::VARCHAR, y.age::VARCHAR FROM both_known WHERE x.age IS DISTINCT FROM y.age
UNION ALL SELECT id, 'nationality', x.nationality, y.nationality FROM both_known WHERE x.nationality IS DISTINCT FROM y.nationality
UNION ALL SELECT id, 'passenger_id', id, NULL FROM extracts WHERE id NOT IN (SELECT id FROM booking)
UNION ALL SELECT id, 'passenger_id', NULL, id FROM booking WHERE id NOT IN (SELECT id FROM extracts)
