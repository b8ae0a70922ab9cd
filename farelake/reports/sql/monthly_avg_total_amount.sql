SELECT reference_year, reference_month, round(avg(exact_amount)::DECIMAL(28, 10), 2)::DOUBLE AS avg_total_amount,
       count(*) AS total_trips, round(sum(exact_amount), 2)::DOUBLE AS total_revenue
FROM trips
GROUP BY ALL
