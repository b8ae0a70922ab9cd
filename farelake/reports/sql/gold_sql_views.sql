WITH months AS (
    SELECT reference_year, reference_month, count(*) AS detail_rows, count(*) AS total_trips,
           avg(exact_amount) AS avg_total_amount
    FROM trips
    GROUP BY ALL
),
peaks AS (
    SELECT reference_year, reference_month, pickup_hour AS peak_hour, count(*) AS peak_hour_trips,
           avg(passenger_count) AS peak_hour_passengers
    FROM trips
    WHERE pickup_hour IS NOT NULL
    GROUP BY reference_year, reference_month, pickup_hour
    QUALIFY row_number() OVER (PARTITION BY reference_year, reference_month ORDER BY count(*) DESC, pickup_hour) = 1
)
FROM months LEFT JOIN peaks USING (reference_year, reference_month)
