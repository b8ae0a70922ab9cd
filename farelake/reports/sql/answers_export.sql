SELECT 'monthly_amount' AS export_name, (row_number() OVER (ORDER BY file_period))::INTEGER AS line_no,
       file_period AS line_label, count(*) AS records, round(avg(exact_amount)::DECIMAL(28, 10), 2)::DOUBLE AS metric
FROM configured_trips
GROUP BY file_period
UNION ALL
SELECT 'may_passengers', (row_number() OVER (ORDER BY pickup_hour NULLS FIRST))::INTEGER, pickup_hour::VARCHAR,
       count(*), round(avg(passenger_count)::DECIMAL(28, 10), 2)::DOUBLE
FROM configured_trips
WHERE file_month = 5
GROUP BY pickup_hour
UNION ALL
SELECT 'quality_summary', (row_number() OVER (ORDER BY file_period, failed_records DESC, rule_name))::INTEGER,
       file_period || '/' || rule_name, failed_records, failed_percentage
FROM quality_runs
WHERE source_table = 'yellow_trips' AND file_period BETWEEN '2023-01' AND '2023-05' AND failed_records > 0
