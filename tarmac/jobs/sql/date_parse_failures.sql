-- Missing and malformed departure dates per source file.
WITH d AS (SELECT _source_file, CASE WHEN trim(departure_date) IN ('', 'NULL', 'null', 'N/A') THEN NULL
                                     ELSE trim(departure_date) END AS dep FROM flight_records)
SELECT _source_file, count(*) AS rows,
       CAST(sum(CASE WHEN dep IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_dates,
       CAST(sum(CASE WHEN dep IS NOT NULL AND (NOT regexp_full_match(dep, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                          OR try_strptime(dep, '%m/%d/%Y') IS NULL) THEN 1 ELSE 0 END) AS BIGINT) AS bad_dates
FROM d GROUP BY _source_file
