WITH events AS (
    SELECT unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS instant, unnest([1, -1]) AS change
    FROM trips
    WHERE tpep_dropoff_datetime > tpep_pickup_datetime
),
levels AS (SELECT *, sum(change) OVER (ORDER BY instant) AS under_way FROM events)
SELECT instant::DATE AS pickup_date, count(*) AS started_trips, max(under_way)::BIGINT AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_time
FROM levels
WHERE change = 1
GROUP BY ALL
