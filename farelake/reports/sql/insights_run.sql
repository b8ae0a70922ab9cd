WITH slots AS (
    SELECT file_period, pickup_hour, count(*) AS trips, round(sum(exact_amount), 2) AS revenue FROM trips GROUP BY ALL
),
lines (insight, trips) AS (
    SELECT 'revenue_by_hour', trips FROM slots
    UNION ALL SELECT 'trips_by_day', count(*) FROM trips GROUP BY pickup_date
    UNION ALL SELECT 'payment_distribution', count(*) FROM trips GROUP BY file_period, TRY_CAST(payment_type AS INTEGER)
    UNION ALL SELECT 'distance_amount_buckets', count(*) FROM trips GROUP BY distance_bucket
    UNION ALL SELECT 'avg_duration_by_month', count(*) FROM trips GROUP BY file_period
    UNION ALL (
        SELECT 'top_revenue_hours', trips
        FROM slots
        ORDER BY revenue DESC NULLS LAST, file_period, pickup_hour NULLS FIRST
        LIMIT 20
    )
)
SELECT insight, count(*) AS result_rows, sum(trips)::BIGINT AS total_trips FROM lines GROUP BY ALL
