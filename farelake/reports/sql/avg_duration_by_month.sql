SELECT reference_year, reference_month,
       round((avg(trip_seconds) / 60)::DECIMAL(28, 11), 2)::DOUBLE AS avg_trip_duration_minutes, count(*) AS total_trips
FROM trips
GROUP BY ALL
