SELECT reference_year, reference_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID,
       DOLocationID, passenger_count, trip_distance, total_amount, array_to_string(broken, ',') AS failed_rules,
       len(broken)::INTEGER AS failed_count
FROM (SELECT *, list_sort(list_filter(map_keys(fails), lambda name: fails[name])) AS broken FROM verdicts)
WHERE source_table = 'yellow_trips' AND len(broken) > 0
