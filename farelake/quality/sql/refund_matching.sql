SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, abs(total_amount) AS amount,
       count(*) FILTER (total_amount < 0) AS reversals, count(*) FILTER (total_amount > 0) AS charges,
       greatest(-sum(sign(total_amount)), 0)::BIGINT AS unmatched_reversals,
       min(file_period) FILTER (total_amount < 0) AS reversal_period,
       min(file_period) FILTER (total_amount > 0) AS charge_period
FROM trips
GROUP BY ALL
HAVING reversals > 0
