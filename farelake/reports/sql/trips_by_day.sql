SELECT pickup_date, count(*) AS total_trips FROM trips GROUP BY ALL
