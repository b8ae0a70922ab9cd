WITH pickups AS (
    SELECT VendorID, tpep_pickup_datetime AS pickup
    FROM trips
    WHERE VendorID IS NOT NULL AND strftime(tpep_pickup_datetime, '%Y-%m') = file_period
),
gaps AS (
    SELECT VendorID, lag(pickup) OVER (PARTITION BY VendorID ORDER BY pickup) AS gap_start, pickup AS gap_end
    FROM pickups
    QUALIFY epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
)
SELECT gaps.*, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000 AS gap_minutes, count(pickup) AS other_vendor_trips
FROM gaps
LEFT JOIN pickups ON pickups.VendorID <> gaps.VendorID AND pickup > gap_start AND pickup < gap_end
GROUP BY ALL
