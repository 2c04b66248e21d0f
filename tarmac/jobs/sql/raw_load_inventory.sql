-- Rows, distinct rows and number of loads per (source file, load time).
SELECT g._source_file, g._loaded_at, g.rows, g.distinct_rows, l.load_count
FROM (SELECT _source_file, _loaded_at, count(*) AS rows,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM flight_records r
                WHERE r._source_file = o._source_file AND r._loaded_at = o._loaded_at)) AS distinct_rows
      FROM flight_records o GROUP BY _source_file, _loaded_at) g
JOIN (SELECT _source_file, count(DISTINCT _loaded_at) AS load_count FROM flight_records GROUP BY _source_file) l
  ON g._source_file = l._source_file
