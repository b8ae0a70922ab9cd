SELECT pickup_hour, round(avg(passenger_count)::DECIMAL(28, 10), 2)::DOUBLE AS avg_passenger_count,
       count(*) AS total_trips
FROM trips
WHERE file_period = '2023-05'
GROUP BY ALL
