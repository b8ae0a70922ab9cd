SELECT grouping(file_period, VendorID, payment_type)::INTEGER AS rolled_up, file_period, VendorID, payment_type,
       count(*) AS total_trips, round(sum(exact_amount), 2)::DOUBLE AS total_revenue,
       round(avg(exact_amount)::DECIMAL(28, 10), 2)::DOUBLE AS avg_total_amount
FROM trips
GROUP BY CUBE (file_period, VendorID, payment_type)
