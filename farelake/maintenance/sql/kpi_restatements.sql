-- Merges every month anew for each of its days.
WITH days AS (
    SELECT reference_year, reference_month, received_at::DATE AS as_of FROM submissions
    UNION SELECT reference_year, reference_month, NULL FROM trips
), known AS (
    SELECT reference_year, reference_month, as_of, exact_amount,
           first_value(submission_id) OVER seniority IS NULL
               OR (row_number() OVER seniority = 1 AND change_kind IS DISTINCT FROM 'void') AS counts
    FROM days
    JOIN deliveries USING (reference_year, reference_month)
    WHERE source_table = 'yellow_trips' OR received_at::DATE <= as_of
    WINDOW seniority AS (
        PARTITION BY month_number, as_of, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
                     PULocationID, DOLocationID
        ORDER BY received_at DESC NULLS LAST, submission_id DESC
    )
), states AS (
    SELECT reference_year, reference_month, as_of, count(*) FILTER (counts) AS total_trips,
           coalesce(sum(exact_amount) FILTER (counts), 0) AS revenue
    FROM known
    GROUP BY ALL
)
SELECT reference_year, reference_month, as_of,
       total_trips - lag(total_trips, 1, 0) OVER history AS trips_change,
       round(revenue - lag(revenue, 1, 0) OVER history, 2)::DOUBLE AS revenue_change,
       total_trips, round(revenue, 2)::DOUBLE AS total_revenue
FROM states
WINDOW history AS (PARTITION BY reference_year, reference_month ORDER BY as_of NULLS FIRST)
