SELECT PULocationID, DOLocationID, pickup_hour // 6 AS day_part, count(*) AS total_trips,
       list(trip_seconds ORDER BY trip_seconds)[(count(*) + 1) // 2] AS median_seconds,
       list(trip_seconds ORDER BY trip_seconds)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM trips
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND trip_seconds > 0
GROUP BY ALL
