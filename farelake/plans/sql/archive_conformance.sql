WITH bare AS (
    SELECT file_year, file_month,
           regexp_replace(COLUMNS(* EXCLUDE (file_year, file_month)), '^[[:space:]]+|[[:space:]]+$', '', 'g')
    FROM yellow_archive
),
typed AS (
    SELECT file_year, file_month,
           TRY_CAST(trunc(TRY_CAST(regexp_extract(COLUMNS('VendorID|LocationID|payment_type'),
               '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(38, 24))) AS INTEGER),
           TRY_CAST(regexp_extract(COLUMNS('_datetime'),
               '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$') AS TIMESTAMP),
           list_filter([TRY_CAST(regexp_extract(COLUMNS('_count|_distance|_amount'),
               '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)], lambda number: isfinite(number))[1]
    FROM bare
)
SELECT VendorID AS vendor_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, tolls_amount, total_amount,
       NULL::DOUBLE AS congestion_surcharge, NULL::DOUBLE AS airport_fee,
       tpep_pickup_datetime::DATE AS pickup_date, hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
       date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60 AS trip_duration_minutes,
       file_year AS reference_year, printf('%02d', file_month) AS reference_month, 'yellow' AS service_type,
       NULL::VARCHAR AS source_file, NULL::VARCHAR AS ingestion_run_id
FROM typed
