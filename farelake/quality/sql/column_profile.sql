SELECT reference_year, reference_month, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value,
       favg(value) AS mean_value, stddev_pop(value) AS stddev_value
FROM trips
UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (passenger_count, trip_distance, fare_amount, tip_amount, tolls_amount, total_amount,
                              congestion_surcharge, airport_fee)
)
GROUP BY ALL
