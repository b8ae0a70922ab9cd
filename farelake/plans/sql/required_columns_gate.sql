WITH sources AS (
    SELECT source_table, list(column_name) AS names, list(lower(column_name)) AS lower_names
    FROM stored_columns
    WHERE source_table IN ('yellow_trips', 'yellow_reissues', 'yellow_archive', 'green_trips')
    GROUP BY ALL
),
lacks AS (
    SELECT source_table,
           list_filter(['VendorID', 'passenger_count', 'total_amount', 'tpep_pickup_datetime', 'tpep_dropoff_datetime'],
                       lambda name: name NOT IN names) AS required,
           list_filter(['trip_distance', 'PULocationID', 'DOLocationID', 'payment_type', 'fare_amount', 'tip_amount',
                        'tolls_amount', 'congestion_surcharge', 'airport_fee'],
                       lambda name: lower(name) NOT IN lower_names) AS optional
    FROM sources
)
SELECT source_table, len(required) = 0 AS accepted,
       coalesce(array_to_string(required, ','), '') AS missing_required,
       coalesce(array_to_string(optional, ','), '') AS missing_optional,
       coalesce(sum(row_count) FILTER (len(required) = 0), 0)::BIGINT AS rows_written
FROM lacks LEFT JOIN landing_files USING (source_table)
GROUP BY ALL
