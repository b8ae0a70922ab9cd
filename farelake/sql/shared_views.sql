-- The opening of every DuckDB statement in the sql/ folders, which restate jobs independently so that tests can
-- compare the two. To run one: <this file> SELECT * FROM (<that file>), with each table as a view under its name.
WITH deliveries AS (
    SELECT *,
           file_year AS reference_year,
           printf('%02d', file_month) AS reference_month,
           printf('%d-%02d', file_year, file_month) AS file_period,
           file_year * 12 + file_month AS month_number,
           tpep_pickup_datetime::DATE AS pickup_date,
           hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
           date_diff('second', date_trunc('second', tpep_pickup_datetime), date_trunc('second', tpep_dropoff_datetime))
               AS trip_seconds,
           total_amount::VARCHAR::DECIMAL(38, 18) AS exact_amount,
           CASE WHEN trip_distance >= 10 THEN '04_10_plus_miles'
                WHEN trip_distance >= 5 THEN '03_5_to_10_miles'
                WHEN trip_distance >= 3 THEN '02_3_to_5_miles'
                WHEN trip_distance >= 1 THEN '01_1_to_3_miles'
                WHEN trip_distance < 1 THEN '00_<1_mile'
                ELSE 'unknown' END AS distance_bucket
    FROM (
        SELECT 'yellow_trips' AS source_table, * FROM yellow_trips
        UNION ALL BY NAME SELECT 'yellow_reissues' AS source_table, * FROM yellow_reissues
        UNION ALL BY NAME SELECT 'yellow_supplements' AS source_table, * FROM yellow_supplements
    )
),
trips AS (FROM deliveries WHERE source_table = 'yellow_trips'),
reissues AS (FROM deliveries WHERE source_table = 'yellow_reissues'),
submissions AS (FROM deliveries WHERE source_table = 'yellow_supplements'),
configured_trips AS (FROM trips WHERE file_year = 2023 AND file_month <= 5),
current_trips AS (FROM reissues UNION ALL FROM trips WHERE month_number NOT IN (SELECT month_number FROM reissues)),
corrected_trips AS (
    FROM deliveries
    WHERE source_table <> 'yellow_reissues'
    WINDOW seniority AS (
        PARTITION BY month_number, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID
        ORDER BY received_at DESC NULLS LAST, submission_id DESC
    )
    QUALIFY first_value(submission_id) OVER seniority IS NULL
        OR (row_number() OVER seniority = 1 AND change_kind IS DISTINCT FROM 'void')
),
verdicts AS (
    SELECT *, MAP {
        'dropoff_before_pickup': tpep_dropoff_datetime < tpep_pickup_datetime,
        'invalid_trip_duration': coalesce(trip_seconds, 0) <= 0,
        'negative_passenger_count': passenger_count < 0,
        'negative_total_amount': total_amount < 0,
        'negative_trip_distance': trip_distance < 0,
        'null_dropoff_datetime': tpep_dropoff_datetime IS NULL,
        'null_passenger_count': passenger_count IS NULL,
        'null_pickup_datetime': tpep_pickup_datetime IS NULL,
        'null_total_amount': total_amount IS NULL,
        'records_outside_reference_month': strftime(tpep_pickup_datetime, '%Y-%m') IS DISTINCT FROM file_period,
        'zero_passenger_count': passenger_count = 0,
        'zero_total_amount': total_amount = 0
    } AS fails
    FROM deliveries
),
rule_results AS (SELECT *, unnest(map_keys(fails)) AS rule_name, unnest(map_values(fails)) AS failed FROM verdicts),
quality_runs AS (
    SELECT source_table, reference_year, reference_month, file_period, month_number, rule_name,
           count(*) AS total_records,
           count(*) FILTER (failed) AS failed_records,
           round((100 * count(*) FILTER (failed) / count(*))::DECIMAL(28, 12), 4)::DOUBLE AS failed_percentage
    FROM rule_results
    GROUP BY ALL
),
stored_columns AS (
    SELECT table_name AS source_table, column_name, ordinal_position,
           CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(data_type) END AS column_type
    FROM information_schema.columns
    WHERE column_name NOT IN ('file_year', 'file_month')
),
landing_files AS (
    SELECT source_table, file_year AS reference_year, printf('%02d', file_month) AS reference_month,
           count(*) AS row_count
    FROM (
        SELECT 'yellow_trips' AS source_table, file_year, file_month FROM yellow_trips
        UNION ALL SELECT 'yellow_reissues', file_year, file_month FROM yellow_reissues
        UNION ALL SELECT 'yellow_archive', file_year, file_month FROM yellow_archive
        UNION ALL SELECT 'green_trips', file_year, file_month FROM green_trips
    )
    GROUP BY ALL
),
calendar_days AS (
    SELECT pickup_date, count(file_year) AS total_trips, coalesce(sum(exact_amount), 0) AS revenue
    FROM (
        SELECT unnest(range(first_day, first_day + INTERVAL 1 MONTH, INTERVAL 1 DAY))::DATE AS pickup_date
        FROM (SELECT DISTINCT make_date(file_year, file_month, 1) AS first_day FROM trips)
    )
    LEFT JOIN trips USING (pickup_date)
    GROUP BY ALL
),
silver_rows AS (
    SELECT source_table, TRY_CAST(VendorID AS INTEGER) AS vendor_id, TRY_CAST(VendorID AS INTEGER) AS VendorID,
           tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
           TRY_CAST(COLUMNS(['PULocationID', 'DOLocationID', 'payment_type']) AS INTEGER),
           fare_amount, tip_amount, tolls_amount, total_amount, congestion_surcharge, airport_fee,
           pickup_date, pickup_hour, trip_seconds / 60 AS trip_duration_minutes,
           reference_year, reference_month, 'yellow' AS service_type
    FROM deliveries
)
