SELECT file_year AS reference_year, printf('%02d', file_month) AS reference_month, hour(pickup)::INTEGER AS pickup_hour,
       count(*) FILTER (yellow) AS yellow_count, count(*) FILTER (NOT yellow) AS green_count, count(*) AS total_trips,
       avg(passenger_count) AS avg_passenger_count
FROM (
    SELECT file_year, file_month, tpep_pickup_datetime AS pickup, passenger_count, true AS yellow FROM yellow_trips
    UNION ALL
    SELECT file_year, file_month, lpep_pickup_datetime, passenger_count, false FROM green_trips
)
GROUP BY ALL
