WITH counted AS (
    SELECT reference_year, reference_month, pickup_date, exact_amount, VendorID, tpep_pickup_datetime,
           tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, PULocationID, DOLocationID, payment_type,
           fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
           congestion_surcharge, airport_fee,
           count(*) FILTER (source_table = 'yellow_trips') AS was, count(*) FILTER (source_table = 'yellow_reissues') AS now
    FROM deliveries
    WHERE source_table <> 'yellow_supplements' AND month_number IN (SELECT month_number FROM reissues)
    GROUP BY ALL
)
SELECT reference_year, reference_month, pickup_date, sum(least(was, now))::BIGINT AS unchanged_rows,
       sum(greatest(was - now, 0))::BIGINT AS removed_rows, sum(greatest(now - was, 0))::BIGINT AS added_rows,
       round(coalesce(sum(exact_amount * (now - was)), 0), 2)::DOUBLE AS revenue_change
FROM counted
GROUP BY ALL
