WITH routes AS (
    SELECT PULocationID, DOLocationID, count(*) AS total_trips, round(sum(exact_amount), 2) AS revenue
    FROM trips
    WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    GROUP BY ALL
    HAVING revenue > 0
)
SELECT PULocationID, DOLocationID, row_number() OVER best_first AS route_rank, total_trips,
       revenue::DOUBLE AS total_revenue, 100 * sum(revenue) OVER best_first / sum(revenue) OVER () AS cumulative_percentage
FROM routes
WINDOW best_first AS (ORDER BY revenue DESC, PULocationID, DOLocationID)
