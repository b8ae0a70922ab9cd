"""Tests that sketch estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import exp, floor, lit, rand

from farelake.analytics import queries, sketches
from tests.support import run_duckdb, collect_tuples

TRIPS_WITH_ROUTE_SQL = (
    "trips WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL"
)


def test_quantile_estimates_are_observed_values_within_rank_tolerance(spark, data_dir):
    measures = run_duckdb(
        data_dir,
        "SELECT reference_year, reference_month, name, list(value ORDER BY value) "
        "FROM (SELECT *, trip_seconds / 60 AS trip_duration_minutes FROM trips) "
        "UNPIVOT (value FOR name IN (total_amount, trip_distance, trip_duration_minutes)) GROUP BY ALL",
    ).fetchall()
    values_by_key = {
        (*key, percentile): sorted_values
        for *key, sorted_values in measures
        for percentile in (50, 90, 99)
    }

    approx_rows = collect_tuples(queries.approx_trip_quantiles(spark, data_dir))

    assert sorted(row[:4] for row in approx_rows) == sorted(values_by_key)
    for *key, count, estimate in approx_rows:
        sorted_values = values_by_key[tuple(key)]
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = count / 1000 + 1
        assert count == len(sorted_values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * key[-1] / 100 <= max_rank + tolerance


def test_distinct_route_estimates_are_within_five_percent(spark, data_dir):
    exact_rows = run_duckdb(
        data_dir,
        "SELECT span, count(*), count(DISTINCT (PULocationID, DOLocationID)) FROM ("
        "SELECT *, unnest([pickup_date::VARCHAR, strftime(pickup_date, '%Y-%m'), 'all']) AS span "
        f"FROM {TRIPS_WITH_ROUTE_SQL} AND pickup_date IS NOT NULL) GROUP BY ALL",
    ).fetchall()

    approx_by_span = {
        span: metrics
        for _, span, *metrics in collect_tuples(
            queries.approx_distinct_routes(spark, data_dir)
        )
    }

    assert len(approx_by_span) == len(exact_rows)
    for span, trip_count, route_count in exact_rows:
        assert approx_by_span[span][0] == trip_count
        assert abs(approx_by_span[span][1] - route_count) <= max(0.05 * route_count, 2)


def assert_frequent_routes_match(
    approx_rows: list[tuple], exact_rows: list[tuple]
) -> None:
    approx_by_route = {row[:4]: row[4:] for row in approx_rows}
    assert approx_by_route.keys() <= {row[:4] for row in exact_rows}
    for *route, count, total in exact_rows:
        if tuple(route) in approx_by_route:
            estimate, period_trips = approx_by_route[tuple(route)]
            assert period_trips == total
            assert abs(estimate - count) <= total / 1000 <= count
        else:
            assert count <= total / 500


def test_approx_frequent_routes_includes_frequent_and_excludes_rare_routes(
    spark, data_dir
):
    exact_rows = run_duckdb(
        data_dir,
        "SELECT *, sum(count) OVER (PARTITION BY reference_year, reference_month) FROM (SELECT reference_year, "
        f"reference_month, PULocationID, DOLocationID, count(*) AS count FROM {TRIPS_WITH_ROUTE_SQL} GROUP BY ALL)",
    ).fetchall()

    assert_frequent_routes_match(
        collect_tuples(queries.approx_frequent_routes(spark, data_dir)), exact_rows
    )


def test_frequent_routes_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows = 200_000
    trips_df = spark.range(0, num_rows, 1, 6).select(
        lit(2023).alias("reference_year"),
        lit("01").alias("reference_month"),
        floor(exp(rand(3) * 16)).alias("PULocationID"),
        lit(-1).alias("DOLocationID"),
    )
    exact_rows = collect_tuples(
        trips_df.groupBy(*trips_df.columns).count().withColumn("total", lit(num_rows))
    )

    assert len(exact_rows) > 50_000
    assert_frequent_routes_match(
        collect_tuples(sketches.frequent_routes(trips_df)), exact_rows
    )
