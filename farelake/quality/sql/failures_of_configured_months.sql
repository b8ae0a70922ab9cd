SELECT 'yellow' AS service_type, reference_year, reference_month, rule_name, total_records, failed_records,
       failed_percentage
FROM quality_runs
WHERE source_table = 'yellow_trips' AND file_period BETWEEN '2023-01' AND '2023-05'
