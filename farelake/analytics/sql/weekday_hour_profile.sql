SELECT isodow(pickup_date)::INTEGER AS pickup_weekday, pickup_hour, count(*) AS total_trips,
       avg(passenger_count) AS avg_passenger_count, count(mph) AS timed_trips, median(mph) AS median_mph
FROM (SELECT *, if(trip_seconds > 0 AND trip_distance > 0, trip_distance / (trip_seconds / 3600), NULL) AS mph FROM trips)
WHERE pickup_date IS NOT NULL
GROUP BY ALL
