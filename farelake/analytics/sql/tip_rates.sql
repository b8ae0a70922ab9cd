SELECT pickup_hour, distance_bucket, count(*) AS card_trips, count(*) FILTER (tip_amount > 0) AS tipped_trips,
       favg(tip_amount) AS avg_tip, 100 * fsum(tip_amount) / fsum(fare_amount) AS tip_percentage
FROM trips
WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount >= 0
GROUP BY ALL
