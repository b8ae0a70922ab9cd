SELECT VendorID, pickup_date, rule_name, count(*) AS total_records, count(*) FILTER (failed) AS failed_records,
       round((100 * count(*) FILTER (failed) / count(*))::DECIMAL(28, 12), 4)::DOUBLE AS failed_percentage
FROM rule_results
WHERE source_table = 'yellow_trips'
GROUP BY ALL
HAVING bool_or(failed)
