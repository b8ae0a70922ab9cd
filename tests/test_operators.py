"""Tests for the generic operators, checked against brute-force reference implementations."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, rand, when

from farelake.analytics.queries import clipped_mean_amount
from farelake.operators.clipping import sigma_clip
from farelake.operators.conform import union_with_schema_merge
from farelake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    join_null_safe,
)
from farelake.operators.ranks import quantile_position, running_totals, values_at_ranks
from farelake.operators.sampling import stratified_sample
from farelake.operators.shares import total_by_join, total_by_window
from farelake.quality.queries import stratified_trip_sample
from tests.support import (
    assert_same_rows,
    run_duckdb,
    get_executed_plan,
    settings,
    values,
    collect_tuples,
)

NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("case_sensitive", ["true", "false"])
def test_union_matches_names_ignoring_case_and_widens_types(spark, case_sensitive):
    first_df = spark.createDataFrame(
        [(1, 2, "N", 7)], "id int, fee long, flag string, `odd.name` int"
    )
    second_df = spark.createDataFrame(
        [(1.5, 2**40, "n/a")], "Fee double, ID long, `odd.name` string"
    )

    with settings(spark, {"spark.sql.caseSensitive": case_sensitive}):
        union_df = union_with_schema_merge([first_df, second_df, first_df])

        assert union_df.dtypes == [
            ("id", "bigint"),
            ("fee", "double"),
            ("flag", "string"),
            ("odd.name", "string"),
        ]
        assert collect_tuples(union_df) == [
            (1, 2.0, "N", "7"),
            (2**40, 1.5, None, "n/a"),
            (1, 2.0, "N", "7"),
        ]


def test_union_rejects_empty_input_and_ambiguous_column_names(spark):
    ambiguous_df = spark.createDataFrame([(1, 2)], "fee int, Fee int")

    with pytest.raises(ValueError, match="no deliveries"):
        union_with_schema_merge([])
    with pytest.raises(ValueError, match="more than case"):
        union_with_schema_merge([ambiguous_df, ambiguous_df])


def test_window_and_join_totals_differ_only_on_null_keys(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 3), (None, 5)], "key string, trips long"
    )

    assert values(total_by_window(df, ["key"], "trips", "total")) == [
        (None, 5, 5),
        ("a", 1, 4),
        ("a", 3, 4),
    ]
    assert values(total_by_join(df, ["key"], "trips", "total")) == [
        ("a", 1, 4),
        ("a", 3, 4),
    ]


def test_lookup_is_broadcast_only_within_size_limit(spark):
    fact_df = spark.createDataFrame([(1,), (None,), (3,)], "key int")
    lookup_df = spark.createDataFrame(
        [(1, "x" * 2000), (None, None)], "key int, name string"
    )

    for limit, strategy in (("3000", "BroadcastHashJoin"), ("1000", "SortMergeJoin")):
        with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
            joined_df = join_null_safe(fact_df, broadcast_if_small(lookup_df), ["key"])

            assert strategy in get_executed_plan(joined_df)
            assert values(joined_df, "key") == [None, 1]


def test_skew_join_splits_hot_key_when_broadcast_is_disabled(spark):
    fact_df = spark.range(0, 90_000, 1, 16).select(
        "id", when(rand(1) < 0.7, 0).otherwise(col("id")).alias("key")
    )
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, NO_BROADCAST_CONF | small_partition_conf):
        lookup_df = broadcast_if_small(fact_df.groupBy("key").count())

        assert "skew=true" in get_executed_plan(
            join_null_safe(fact_df, lookup_df, ["key"]).agg(F.sum("id"))
        )
        assert "skew=true" in get_executed_plan(
            fact_df.join(lookup_df, "key").agg(F.sum("id"))
        )


@pytest.mark.parametrize(
    "changed", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_values_at_ranks_match_sorted_list(spark, changed):
    rng = random.Random(2)
    groups = {
        None: [5.0],
        "hot": [7.5] * 900 + [rng.uniform(7, 8) for _ in range(300)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(501)]
        + [math.inf, -math.inf],
        "zeros": [-1e-9, -0.0, 0.0, 1e-9],
    }
    rows = [(key, x) for key, group in groups.items() for x in [*group, None]] + [
        ("empty", None)
    ]
    quantiles = {
        "low": (1, 1000),
        "quartile": (1, 4),
        "median": (1, 2),
        "tail": (9, 10),
        "top": (1, 1),
    }

    with settings(spark, changed):
        df = spark.createDataFrame(rows, "key string, x double")
        actual = collect_tuples(
            values_at_ranks(
                df,
                ["key"],
                "x",
                {name: quantile_position(*q) for name, q in quantiles.items()},
            )
        )

    assert {key: stats for key, *stats in actual} == {
        key: [
            len(group),
            *[
                sorted(group)[math.ceil(len(group) * Fraction(*q)) - 1]
                for q in quantiles.values()
            ],
        ]
        for key, group in groups.items()
    }


def test_nan_ranks_above_all_values(spark):
    df = spark.createDataFrame(
        [(1, math.nan), (1, math.inf), (1, 2.0)], "key int, x double"
    )
    result_df = values_at_ranks(
        df,
        ["key"],
        "x",
        {"median": quantile_position(1, 2), "top": quantile_position(1, 1)},
    )

    assert_same_rows(collect_tuples(result_df), [(1, 3, math.inf, math.nan)])


def test_running_totals_accumulate_across_bucket_boundaries(spark):
    amounts = [random.Random(seed).randint(-5, 9) for seed in range(200)]
    df = spark.createDataFrame(
        list(enumerate(amounts, -60)), "place long, amount long"
    ).repartition(5)
    result_df = running_totals(
        df, floor(col("place") / 7), ["place"], {"so_far": col("amount")}
    )

    assert collect_tuples(
        result_df.orderBy("place").select("so_far", "so_far_overall")
    ) == [(total, sum(amounts)) for total in accumulate(amounts)]


def reference_sigma_clip(group: list[float]) -> tuple:
    retained, iterations = [Fraction(repr(x)) for x in group], 0
    while True:
        mean = sum(retained) / len(retained)
        variance = sum((x - mean) ** 2 for x in retained) / len(retained)
        inliers = [x for x in retained if (x - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            return (
                len(group),
                iterations,
                len(retained),
                float(mean),
                float(min(retained)),
                float(max(retained)),
            )
        retained, iterations = inliers, iterations + 1


@pytest.mark.parametrize(
    "cells", [{}, {"resolution": 1}], ids=["narrow cells", "wide cells"]
)
def test_sigma_clip_matches_exact_reference(spark, cells):
    rng = random.Random(3)
    groups = {
        None: [4.2],
        "constant": [0.1] * 30,
        "exactly three deviations": [0.1] * 9 + [0.7],
        "just beyond": [0.1] * 10 + [0.7],
        "last digit": [0.3] * 10 + [0.1 + 0.2],
        "staircase": [1.0] * 40 + [(-5.0) ** power for power in range(1, 15)],
        "wild": [rng.gauss(20, 5) for _ in range(300)] + [1e300, -1e150, 1e-300],
    }
    rows = [(key, x) for key, group in groups.items() for x in [*group, None]]
    df = spark.createDataFrame(rows, "k string, x double")

    actual = {
        key: tuple(stats)
        for key, *stats in collect_tuples(sigma_clip(df, ["k"], "x", **cells))
    }

    assert actual == {key: reference_sigma_clip(group) for key, group in groups.items()}


def test_sigma_clip_keeps_all_values_when_mean_is_not_finite(spark):
    df = spark.createDataFrame(
        [(1, 1.0), (1, math.nan), (2, 1.0), (2, math.inf)], "k int, x double"
    )
    expected = [
        (1, 2, 0, 2, math.nan, 1.0, math.nan),
        (2, 2, 0, 2, math.inf, 1.0, math.inf),
    ]

    assert_same_rows(collect_tuples(sigma_clip(df, ["k"], "x")), expected)


def test_clipped_mean_amount_matches_reference(spark, data_dir):
    groups = run_duckdb(
        data_dir,
        "SELECT reference_year, reference_month, distance_bucket, list(total_amount) "
        "FROM trips WHERE total_amount IS NOT NULL GROUP BY ALL",
    ).fetchall()

    assert_same_rows(
        collect_tuples(clipped_mean_amount(spark, data_dir)),
        [(*key, *reference_sigma_clip(amounts)) for *key, amounts in groups],
    )


def test_trip_sample_has_exact_stratum_sizes_and_is_representative(spark, data_dir):
    sample_df = stratified_trip_sample(spark, data_dir)
    population = run_duckdb(
        data_dir, f"SELECT {', '.join(sample_df.columns[:-2])} FROM trips"
    ).fetchall()
    sampled_rows = collect_tuples(sample_df)

    def get_early_month_share(rows: list[tuple]) -> float:
        return sum(row[4] is not None and row[4].day <= 15 for row in rows) / len(rows)

    assert Counter(row[:-2] for row in sampled_rows) <= Counter(population)
    for stratum, stratum_size in Counter(row[:3] for row in population).items():
        stratum_sample, sample_size = [
            row for row in sampled_rows if row[:3] == stratum
        ], math.ceil(stratum_size / 100)
        assert [row[-2:] for row in stratum_sample] == [
            (stratum_size, stratum_size / sample_size)
        ] * sample_size
        population_share = get_early_month_share(
            [row for row in population if row[:3] == stratum]
        )
        assert abs(
            get_early_month_share(stratum_sample) - population_share
        ) <= 2.5 / math.sqrt(sample_size)


def test_sampling_depends_on_seed_not_row_order_and_selects_duplicates_individually(
    spark,
):
    df = spark.range(90_000).selectExpr(
        "int(NULL) AS stratum", "greatest(id, 29999) AS x"
    )

    def draw_sample(source_df, seed):
        return values(stratified_sample(source_df, ["stratum"], 100, seed), "x")

    sample = draw_sample(df, 1)
    assert len(sample) == 900
    assert sample.count(29_999) == pytest.approx(300, abs=60)
    assert sample == draw_sample(df.orderBy(rand(5)).repartition(3), 1)
    assert sample != draw_sample(df, 2)


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    df = spark.range(100_000).selectExpr(
        "0 AS stratum", "if(id < 50000, id div 10, id) AS x"
    )

    sample = values(stratified_sample(df, ["stratum"], 100, 1), "x")

    assert len(sample) == 1000
    assert sum(x < 5000 for x in sample) == pytest.approx(500, abs=60)
