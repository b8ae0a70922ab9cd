SELECT reference_year, reference_month, count(*) AS raw_trips, count(*) FILTER (clean) AS clean_trips,
       avg(exact_amount) AS raw_avg_amount, avg(exact_amount) FILTER (clean) AS clean_avg_amount,
       sum(exact_amount)::DOUBLE AS raw_revenue, (sum(exact_amount) FILTER (clean))::DOUBLE AS clean_revenue,
       avg(passenger_count) AS raw_avg_passengers, avg(passenger_count) FILTER (clean) AS clean_avg_passengers
FROM (
    SELECT *, trip_seconds > 0 AND strftime(tpep_pickup_datetime, '%Y-%m') = file_period AND total_amount > 0
              AND passenger_count > 0 AND coalesce(trip_distance, 0) >= 0 AS clean
    FROM trips
)
GROUP BY ALL
