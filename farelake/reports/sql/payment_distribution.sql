SELECT *, round((100 * total_trips / sum(total_trips) OVER period)::DECIMAL(28, 12), 2)::DOUBLE AS trip_share_percentage
FROM (
    SELECT reference_year, reference_month, TRY_CAST(payment_type AS INTEGER) AS payment_type, count(*) AS total_trips
    FROM trips
    GROUP BY ALL
)
WINDOW period AS (PARTITION BY reference_year, reference_month)
