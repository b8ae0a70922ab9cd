WITH ends AS (
    SELECT unnest([PULocationID, DOLocationID]) AS location_id, unnest([-1, 1]) AS change,
           date_trunc('hour', unnest([tpep_pickup_datetime, tpep_dropoff_datetime])) AS hour_start
    FROM trips
),
hours AS (
    SELECT location_id, hour_start, count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals,
           sum(change)::BIGINT AS net_flow
    FROM ends
    WHERE location_id IS NOT NULL AND hour_start IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(net_flow) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT AS day_balance
FROM hours
