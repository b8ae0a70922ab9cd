WITH mixes AS (
    SELECT VendorID, reference_year, reference_month, month_number, count(*) AS trips, histogram(distance_bucket) AS mix
    FROM trips
    GROUP BY ALL
),
shares AS (
    SELECT *, (coalesce(mix[band], 0) + 1) / (trips + 6) AS share
    FROM (
        SELECT *, unnest(['unknown', '00_<1_mile', '01_1_to_3_miles', '02_3_to_5_miles', '03_5_to_10_miles',
                          '04_10_plus_miles']) AS band
        FROM mixes
    )
)
SELECT now.VendorID, now.reference_year, now.reference_month, now.trips AS total_trips, earlier.trips AS previous_trips,
       sum((now.share - earlier.share) * ln(now.share / earlier.share)) AS stability_index
FROM shares now
JOIN shares earlier ON now.VendorID IS NOT DISTINCT FROM earlier.VendorID AND now.band = earlier.band
    AND now.month_number = earlier.month_number + 1
GROUP BY ALL
