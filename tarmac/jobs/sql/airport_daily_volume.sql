-- Daily flights per arrival airport with the trailing seven-day mean.
SELECT airport_code, departure_date, flights,
       sum(flights) OVER (PARTITION BY airport_code ORDER BY departure_date
                          RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM (SELECT arrival_airport_code AS airport_code, departure_date, count(*) AS flights
      FROM stg_flights WHERE arrival_airport_code IS NOT NULL GROUP BY 1, 2) d
