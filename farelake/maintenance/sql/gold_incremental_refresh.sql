SELECT reference_year, reference_month, pickup_hour, avg(passenger_count) AS avg_passenger_count,
       count(*) AS total_trips, source_table = 'yellow_reissues' AS refreshed
FROM current_trips
GROUP BY ALL
