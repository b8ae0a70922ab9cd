SELECT reference_year, reference_month, rule_name, max(total_records) AS total_records,
       sum(failed_records)::BIGINT AS failed_records, max(failed_percentage) AS max_failed_percentage
FROM quality_runs
WHERE source_table IN ('yellow_trips', 'yellow_reissues')
GROUP BY ALL
HAVING sum(failed_records) > 0
