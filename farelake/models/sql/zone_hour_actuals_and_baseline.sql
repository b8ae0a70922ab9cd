WITH hours AS (
    SELECT LocationID, unnest(range(TIMESTAMP '2023-06-01', TIMESTAMP '2023-06-08', INTERVAL 1 HOUR)) AS hour_start
    FROM taxi_zones
),
actuals AS (
    SELECT PULocationID AS LocationID, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS pickups
    FROM trips
    GROUP BY ALL
),
history AS (
    SELECT LocationID, sum(pickups) / 3624 AS per_hour
    FROM actuals
    WHERE hour_start >= '2023-01-01' AND hour_start < '2023-06-01'
    GROUP BY ALL
)
SELECT LocationID, hour_start, coalesce(pickups, 0) AS actual_trips, coalesce(per_hour, 0) AS baseline_trips
FROM hours LEFT JOIN actuals USING (LocationID, hour_start) LEFT JOIN history USING (LocationID)
