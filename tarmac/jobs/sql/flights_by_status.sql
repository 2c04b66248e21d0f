-- Fact rows per flight status as written.
SELECT flight_status, count(*) AS flights FROM fact_rows GROUP BY flight_status
