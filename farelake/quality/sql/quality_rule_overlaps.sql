SELECT reference_year, reference_month,
       array_to_string([name FOR name IN map_keys(fails) IF fails[name]], ',') AS failed_rules,
       count(*) AS total_trips, round(sum(exact_amount), 2)::DOUBLE AS total_revenue
FROM verdicts
WHERE source_table = 'yellow_trips' AND list_contains(map_values(fails), true)
GROUP BY ALL
