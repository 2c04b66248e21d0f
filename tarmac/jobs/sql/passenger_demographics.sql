-- Passenger dimension rows per gender and age band.
SELECT gender, CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age <= 17 THEN '0-17' WHEN age <= 34 THEN '18-34'
                    WHEN age <= 54 THEN '35-54' ELSE '55+' END AS age_band, count(*) AS passengers
FROM stg_passengers GROUP BY 1, 2
