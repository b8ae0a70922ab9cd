SELECT reference_year, reference_month, count(*) - count(submission_id) AS rows_before,
       count(submission_id) AS rows_appended, count(*) AS row_count, count(DISTINCT source_table) AS run_ids,
       round(sum(exact_amount), 2)::DOUBLE AS total_revenue
FROM deliveries
WHERE source_table = 'yellow_trips' OR change_kind = 'add'
GROUP BY ALL
