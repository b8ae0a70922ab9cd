WITH priced AS (SELECT *, fare_amount::VARCHAR::DECIMAL(32, 18) AS fare FROM trips WHERE fare_amount > 0),
routes AS (
    SELECT PULocationID, DOLocationID, count(*) AS route_trips,
           list(fare ORDER BY fare)[(count(*) + 3) // 4] AS low, list(fare ORDER BY fare)[(3 * count(*) + 3) // 4] AS high
    FROM priced
    GROUP BY ALL
    HAVING route_trips >= 20
)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount, route_trips,
       low::VARCHAR::DOUBLE AS lower_quartile, high::VARCHAR::DOUBLE AS upper_quartile,
       if(fare > high, 'high', 'low') AS side
FROM priced JOIN routes USING (PULocationID, DOLocationID)
WHERE fare NOT BETWEEN low - 3 * (high - low) AND high + 3 * (high - low)
