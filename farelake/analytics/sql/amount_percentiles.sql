SELECT reference_year, reference_month, distance_bucket, count(*) AS priced_trips,
       quantile_cont(total_amount, 0.25) AS p25, quantile_cont(total_amount, 0.5) AS p50,
       quantile_cont(total_amount, 0.75) AS p75, quantile_cont(total_amount, 0.99) AS p99
FROM trips
WHERE total_amount IS NOT NULL
GROUP BY ALL
