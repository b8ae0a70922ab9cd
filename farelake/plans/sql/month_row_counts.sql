SELECT reference_year, reference_month, count(*) AS row_count FROM trips GROUP BY ALL
