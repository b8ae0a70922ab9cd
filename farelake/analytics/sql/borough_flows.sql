SELECT reference_year, reference_month, origin.Borough AS pickup_borough, destination.Borough AS dropoff_borough,
       count(*) AS total_trips,
       count(*) FILTER ('Airport' IN (origin.service_zone, destination.service_zone)) AS airport_trips,
       round(sum(exact_amount), 2)::DOUBLE AS total_revenue
FROM trips
LEFT JOIN taxi_zones origin ON PULocationID = origin.LocationID
LEFT JOIN taxi_zones destination ON DOLocationID = destination.LocationID
GROUP BY ALL
