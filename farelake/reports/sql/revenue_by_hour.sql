SELECT reference_year, reference_month, pickup_hour,
       round(avg(exact_amount)::DECIMAL(28, 10), 2)::DOUBLE AS avg_total_amount,
       round(sum(exact_amount), 2)::DOUBLE AS total_revenue, count(*) AS total_trips
FROM trips
GROUP BY ALL
