WITH usual AS (
    SELECT pickup_date, total_trips, median(total_trips) OVER (PARTITION BY isodow(pickup_date)) AS usual_trips
    FROM calendar_days
),
spread AS (
    SELECT *, median(abs(total_trips - usual_trips)) OVER (PARTITION BY isodow(pickup_date)) AS usual_deviation
    FROM usual
)
SELECT *, CASE WHEN total_trips > usual_trips + 5 * usual_deviation THEN 'high'
               WHEN total_trips < usual_trips - 5 * usual_deviation THEN 'low'
               ELSE 'normal' END AS verdict
FROM spread
