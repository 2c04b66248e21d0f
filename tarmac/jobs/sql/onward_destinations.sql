-- Each travel day's airports against those of the passenger's next later travel day.
WITH visits AS (SELECT DISTINCT passenger_id, departure_date AS day, arrival_airport_code AS airport FROM stg_flights WHERE arrival_airport_code IS NOT NULL),
days AS (SELECT a.passenger_id, a.day, min(b.day) AS next_day FROM (SELECT DISTINCT passenger_id, day FROM visits) a
  JOIN (SELECT DISTINCT passenger_id, day FROM visits) b ON a.passenger_id = b.passenger_id AND b.day > a.day GROUP BY ALL)
SELECT f.airport AS from_airport, t.airport AS to_airport, count(*) AS moves, count(DISTINCT d.passenger_id) AS passengers, avg(next_day - d.day) AS avg_days
FROM days d JOIN visits f ON f.passenger_id = d.passenger_id AND f.day = d.day JOIN visits t ON t.passenger_id = d.passenger_id AND t.day = d.next_day
GROUP BY ALL
