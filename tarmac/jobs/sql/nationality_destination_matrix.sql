-- Flights by passenger nationality and destination continent.
SELECT nationality, continent_code, count(*) AS flights FROM fact_rows GROUP BY nationality, continent_code
