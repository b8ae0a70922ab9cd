SELECT * EXCLUDE (file_year, file_month), file_year, file_month
FROM (
    SELECT 'yellow_trips' AS source_table, * FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'yellow_reissues' AS source_table, * FROM yellow_reissues
)
