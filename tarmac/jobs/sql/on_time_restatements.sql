-- For every month of loads, each file's latest delivery up to then, counted afresh.
WITH months AS (SELECT DISTINCT date_trunc('month', _loaded_at) AS m FROM flight_records),
latest AS (SELECT m, _source_file, max(_loaded_at) AS _loaded_at FROM months
  JOIN (SELECT DISTINCT _source_file, _loaded_at FROM flight_records) d ON date_trunc('month', d._loaded_at) <= m GROUP BY ALL),
figures AS (SELECT m, date_trunc('month', departure_date) AS departed, count(*) AS n,
    count(*) FILTER (flight_status = 'On Time') AS on_time, count(*) FILTER (flight_status = 'Delayed') AS delayed
  FROM latest JOIN stg_flights USING (_source_file, _loaded_at) GROUP BY ALL),
previous AS (SELECT m, lag(m) OVER (ORDER BY m) AS earlier FROM months)
SELECT strftime(f.m, '%Y-%m') AS known_month, strftime(f.departed, '%Y-%m') AS departure_month, f.n AS total_flights, f.on_time, f.delayed,
  ((2000 * f.on_time + f.n) // (2 * f.n)) / 10.0 AS on_time_pct, f.n - coalesce(e.n, 0) AS flights_added
FROM figures f JOIN previous p ON p.m = f.m LEFT JOIN figures e ON e.m = p.earlier AND e.departed = f.departed
