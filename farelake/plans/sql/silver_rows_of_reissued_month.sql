SELECT * EXCLUDE (source_table)
FROM silver_rows
WHERE source_table = 'yellow_reissues' AND reference_year = 2023 AND reference_month = '03'
