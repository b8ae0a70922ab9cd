WITH bands AS (
    SELECT month_number, distance_bucket, count(*) AS trips, avg(exact_amount) AS mean
    FROM trips
    WHERE total_amount IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT month_number, reference_year, reference_month, count(*) AS trips, avg(exact_amount) AS mean
    FROM trips
    WHERE total_amount IS NOT NULL
    GROUP BY ALL
)
SELECT this_month.reference_year, this_month.reference_month, distance_bucket,
       coalesce(now.trips, 0) AS priced_trips, coalesce(earlier.trips, 0) AS previous_trips,
       now.mean AS mean_amount, earlier.mean AS previous_mean,
       (priced_trips / this_month.trips - previous_trips / last_month.trips)
           * (coalesce(earlier.mean, now.mean) - last_month.mean) AS mix_effect,
       coalesce(priced_trips / this_month.trips * (now.mean - earlier.mean), 0) AS price_effect
FROM bands now
FULL JOIN (SELECT * REPLACE (month_number + 1 AS month_number) FROM bands) earlier USING (month_number, distance_bucket)
JOIN months this_month USING (month_number)
JOIN months last_month ON last_month.month_number = this_month.month_number - 1
