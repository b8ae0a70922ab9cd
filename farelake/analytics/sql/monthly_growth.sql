WITH months AS (
    SELECT VendorID, reference_year, reference_month, month_number, count(*) AS trips,
           coalesce(sum(exact_amount), 0) AS revenue
    FROM trips
    GROUP BY ALL
)
SELECT now.VendorID, now.reference_year, now.reference_month, now.trips AS total_trips,
       100 * now.trips / sum(now.trips) OVER (PARTITION BY now.month_number) AS trip_share_percentage,
       100 * (now.trips - earlier.trips) / earlier.trips AS trip_growth_percentage,
       round(now.revenue, 2)::DOUBLE AS total_revenue,
       round(sum(now.revenue) OVER year_so_far, 2)::DOUBLE AS year_to_date_revenue
FROM months now
LEFT JOIN months earlier
    ON now.VendorID IS NOT DISTINCT FROM earlier.VendorID AND now.month_number = earlier.month_number + 1
WINDOW year_so_far AS (PARTITION BY now.VendorID, now.reference_year ORDER BY now.month_number)
