SELECT unnest(['gold_yellow_trips', 'gold_monthly_yellow_kpis', 'gold_hourly_passenger_kpis']) AS dataset,
       reference_year, reference_month,
       unnest([count(*), 1, count(DISTINCT coalesce(pickup_hour, -1))]) AS row_count,
       count(*) AS total_trips,
       round(sum(exact_amount), 2)::DOUBLE * unnest([1, 1, NULL]) AS total_revenue
FROM trips
WHERE file_year = 2023
GROUP BY reference_year, reference_month
