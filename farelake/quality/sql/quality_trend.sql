WITH RECURSIVE paired AS (
    SELECT now.*, 100 * earlier.failed_records / earlier.total_records AS previous_percentage,
           now.failed_records * earlier.total_records > earlier.failed_records * now.total_records AS rose
    FROM quality_runs now
    LEFT JOIN quality_runs earlier
        ON (earlier.source_table, earlier.rule_name, earlier.month_number + 1)
            = (now.source_table, now.rule_name, now.month_number)
    WHERE now.source_table = 'yellow_trips'
),
streaks AS (
    SELECT *, 0 AS rising_months FROM paired WHERE rose IS NOT TRUE
    UNION ALL
    SELECT paired.*, rising_months + 1
    FROM streaks
    JOIN paired ON paired.rose AND paired.rule_name = streaks.rule_name
        AND paired.month_number = streaks.month_number + 1
)
SELECT reference_year, reference_month, rule_name, 100 * failed_records / total_records AS failed_percentage,
       previous_percentage, rising_months
FROM streaks
