WITH totals AS (
    SELECT reference_year, reference_month, PULocationID, count(*) AS total_trips,
           round(coalesce(sum(exact_amount), 0), 2)::DOUBLE AS total_revenue
    FROM trips
    WHERE PULocationID IS NOT NULL
    GROUP BY ALL
)
SELECT reference_year, reference_month, (row_number() OVER best_first)::INTEGER AS zone_rank, PULocationID, Borough,
       zone_name, total_trips, total_revenue
FROM totals LEFT JOIN taxi_zones ON PULocationID = LocationID
WINDOW best_first AS (PARTITION BY reference_year, reference_month ORDER BY total_revenue DESC, PULocationID)
QUALIFY zone_rank <= 10
