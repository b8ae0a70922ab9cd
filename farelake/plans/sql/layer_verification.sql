WITH weighed AS (
    SELECT * EXCLUDE (source_table),
           (source_table = 'yellow_reissues' OR (reference_year, reference_month) NOT IN (
               SELECT (reference_year, reference_month) FROM reissues
           ))::INTEGER AS due,
           (source_table = 'yellow_trips')::INTEGER AS held
    FROM silver_rows
    WHERE source_table <> 'yellow_supplements'
),
balanced AS (
    SELECT *,
           sum(due - held) OVER (
               PARTITION BY reference_year, reference_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
                            passenger_count, trip_distance, payment_type, fare_amount, tip_amount, total_amount,
                            PULocationID, DOLocationID, tolls_amount, congestion_surcharge, airport_fee
           ) AS silver_lacks,
           sum(due - held) OVER (
               PARTITION BY reference_year, reference_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
                            passenger_count, trip_distance, payment_type, fare_amount, tip_amount, total_amount
           ) AS gold_lacks
    FROM weighed
),
hours AS (
    SELECT reference_year, reference_month, pickup_hour,
           sum(due) = sum(held) AND avg(passenger_count) FILTER (due = 1)
               IS NOT DISTINCT FROM avg(passenger_count) FILTER (held = 1) AS same
    FROM weighed
    GROUP BY reference_year, reference_month, pickup_hour
),
months AS (
    SELECT reference_year, reference_month,
           (count(total_amount) FILTER (due = 1), round(sum(total_amount) FILTER (due = 1), 6))
               IS NOT DISTINCT FROM
           (count(total_amount) FILTER (held = 1), round(sum(total_amount) FILTER (held = 1), 6)) AS same
    FROM weighed
    GROUP BY reference_year, reference_month
),
kpis AS (
    SELECT reference_year, reference_month, bool_and(same) AS kpis_match
    FROM (FROM hours UNION ALL BY NAME FROM months)
    GROUP BY ALL
)
SELECT reference_year, reference_month, pickup_date,
       sum(due)::BIGINT AS bronze_rows, sum(held)::BIGINT AS silver_rows, sum(held)::BIGINT AS gold_rows,
       bool_and(silver_lacks = 0) AS silver_matches, bool_and(gold_lacks = 0) AS gold_matches, kpis_match
FROM balanced
JOIN kpis USING (reference_year, reference_month)
GROUP BY ALL
