SELECT reference_year, reference_month, strftime(pickup_date, '%Y-%m') AS pickup_month,
       (month_number - 12 * year(pickup_date) - month(pickup_date))::INTEGER AS months_late,
       count(*) AS total_trips, round(sum(exact_amount), 2)::DOUBLE AS total_revenue
FROM trips
GROUP BY ALL
