SELECT reference_year, reference_month, TRY_CAST(payment_type AS INTEGER) AS payment_type, count(*) AS total_trips,
       round((100 * count(*) / max(period_trips))::DECIMAL(28, 12), 2)::DOUBLE AS trip_share_percentage
FROM trips JOIN (SELECT file_period, count(*) AS period_trips FROM trips GROUP BY ALL) USING (file_period)
GROUP BY ALL
