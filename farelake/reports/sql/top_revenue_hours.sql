SELECT reference_year, reference_month, pickup_hour, round(sum(exact_amount), 2)::DOUBLE AS total_revenue,
       count(*) AS total_trips
FROM trips
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, reference_year, reference_month, pickup_hour NULLS FIRST
LIMIT 20
