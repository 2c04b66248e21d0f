-- Layout, header check, data lines and repeated lines per landed file.
WITH per_line AS (SELECT file_name, line_no, count(*) AS copies, min(line) AS line FROM extract_lines GROUP BY 1, 2)
SELECT file_name,
       CASE WHEN file_name LIKE '%.csv' THEN 'comma' WHEN file_name LIKE '%.tsv' THEN 'tab' ELSE 'unknown' END AS layout,
       coalesce(CASE WHEN file_name LIKE '%.csv' THEN max(CASE WHEN line_no = 1 THEN line END) =
                  'row_number,passenger_id,first_name,last_name,gender,age,nationality,airport_name,airport_country_code,country_name,airport_continent,continents,departure_date,arrival_airport,pilot_name,flight_status,ticket_type'
                WHEN file_name LIKE '%.tsv' THEN max(CASE WHEN line_no = 1 THEN line END) =
                  replace('passenger_id,first_name,last_name,gender,age,nationality,airport_name,airport_country_code,country_name,airport_continent,continents,departure_date,arrival_airport,pilot_name,flight_status,ticket_type,passenger_status', ',', chr(9))
           END, false) AS header_ok,
       CAST(sum(CASE WHEN line_no > 1 THEN 1 ELSE 0 END) AS BIGINT) AS data_lines,
       CAST(sum(CASE WHEN copies > 1 THEN 1 ELSE 0 END) AS BIGINT) AS repeated_lines
FROM per_line GROUP BY file_name
