WITH gaps AS (
    SELECT *, round(exact_amount - coalesce(list_sum([
               fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
               airport_fee
           ]::VARCHAR[]::DECIMAL(38, 18)[]), 0), 2) AS gap
    FROM trips
)
SELECT reference_year, reference_month, VendorID, count(*) AS total_trips, count(gap) AS checked_trips,
       count(*) FILTER (gap > 0) AS over_trips, count(*) FILTER (gap < 0) AS under_trips,
       coalesce(sum(gap), 0)::DOUBLE AS net_gap, coalesce(sum(abs(gap)), 0)::DOUBLE AS absolute_gap
FROM gaps
GROUP BY ALL
