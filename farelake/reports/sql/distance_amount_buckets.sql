SELECT distance_bucket, count(*) AS total_trips,
       round(avg(trip_distance::VARCHAR::DECIMAL(38, 18))::DECIMAL(28, 10), 2)::DOUBLE AS avg_trip_distance,
       round(avg(exact_amount)::DECIMAL(28, 10), 2)::DOUBLE AS avg_total_amount,
       round(sum(exact_amount), 2)::DOUBLE AS total_revenue
FROM trips
GROUP BY ALL
