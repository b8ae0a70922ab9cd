SELECT VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime, vendor_id, pickup_date,
       pickup_hour, reference_year, reference_month, trip_duration_minutes, trip_distance, payment_type, fare_amount,
       tip_amount, NULL::VARCHAR AS source_file, NULL::VARCHAR AS ingestion_run_id
FROM silver_rows
WHERE source_table = 'yellow_trips'
