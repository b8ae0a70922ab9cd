SELECT today.pickup_date, today.total_trips, round(today.revenue, 2)::DOUBLE AS total_revenue,
       avg(earlier.total_trips) FILTER (earlier.pickup_date > today.pickup_date - 7) AS avg_trips_7d,
       max(earlier.total_trips) FILTER (earlier.pickup_date = today.pickup_date - 7) AS trips_week_before
FROM calendar_days today
JOIN calendar_days earlier ON earlier.pickup_date BETWEEN today.pickup_date - 7 AND today.pickup_date
GROUP BY ALL
