WITH cells AS (
    SELECT file_year, file_month, column_name, regexp_replace(raw, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bare
    FROM yellow_archive
    UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (VendorID, PULocationID, DOLocationID, payment_type, tpep_pickup_datetime,
                                tpep_dropoff_datetime, passenger_count, trip_distance, fare_amount, tip_amount,
                                tolls_amount, total_amount)
    )
),
judged AS (
    SELECT *, CASE
        WHEN column_name LIKE '%datetime' THEN TRY_CAST(bare AS TIMESTAMP) IS NOT NULL
            AND regexp_full_match(bare, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        WHEN column_name LIKE '%ID' OR column_name = 'payment_type'
            THEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)')
            AND trunc(TRY_CAST(bare AS DECIMAL(38, 24))) BETWEEN -2147483648 AND 2147483647
        ELSE regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(bare AS DOUBLE))
    END IS TRUE AS readable
    FROM cells
)
SELECT file_year AS reference_year, printf('%02d', file_month) AS reference_month, column_name,
       count(*) FILTER (bare IS NULL) AS null_values, count(*) FILTER (bare = '') AS blank_values,
       count(*) FILTER (readable) AS readable_values, count(*) FILTER (bare <> '' AND NOT readable) AS unreadable_values
FROM judged
GROUP BY ALL
