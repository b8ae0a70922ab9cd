SELECT side, location_id, count(*) AS total_trips, round(sum(exact_amount), 2)::DOUBLE AS total_revenue,
       min(file_period) AS first_period, max(file_period) AS last_period
FROM (SELECT *, unnest(['pickup', 'dropoff']) AS side, unnest([PULocationID, DOLocationID]) AS location_id FROM trips)
ANTI JOIN taxi_zones ON location_id = LocationID
GROUP BY ALL
