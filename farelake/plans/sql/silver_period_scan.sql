SELECT 'yellow' AS service_type, reference_year, reference_month, VendorID, tpep_pickup_datetime,
       tpep_dropoff_datetime, passenger_count, total_amount
FROM trips
WHERE file_year = 2023 AND file_month IN (2, 5, 12)
