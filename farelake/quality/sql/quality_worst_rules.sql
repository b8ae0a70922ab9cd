SELECT reference_year, reference_month, rule_name, failed_records, failed_percentage
FROM quality_runs
WHERE source_table = 'yellow_trips' AND failed_records > 0
ORDER BY failed_percentage DESC, failed_records DESC, file_period, rule_name
LIMIT 50
