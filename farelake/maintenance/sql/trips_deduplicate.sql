SELECT * EXCLUDE (file_year, file_month), min(file_year) AS reference_year,
       printf('%02d', min(file_year * 100 + file_month) % 100) AS reference_month,
       count(*) AS copies, count(DISTINCT (file_year, file_month)) AS periods
FROM yellow_trips
GROUP BY ALL
