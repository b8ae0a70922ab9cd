"""Tests for column expressions, using Python's decimal arithmetic as the numeric reference."""

import math
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import expr, lit

from farelake.functions import clock, exact
from farelake.functions.bands import DISTANCE_BANDS, Bands
from farelake.functions.months import PADDED_MONTH, month_label
from farelake.functions.text import parse_text_sql
from farelake.periods import Period, parse_month, make_periods, select_periods
from farelake.schemas import DOUBLE, DROPOFF, INT, WALL_CLOCK
from tests.support import make_df, make_trip, collect_tuples


def round_to_cents(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def compute_tally_metrics(spark, groups: list[list]) -> list[tuple]:
    df = spark.createDataFrame(
        [(key, x) for key, group in enumerate(groups) for x in group],
        "key int, x double",
    )
    sum_states_df = (
        df.groupBy("key").agg(exact.sum_state("x").alias("xs")).orderBy("key")
    )
    return collect_tuples(
        sum_states_df.select(
            exact.total("xs", 2), exact.mean("xs", 2), exact.total_or_zero("xs")
        )
    )


def test_totals_and_means_match_decimal_arithmetic(spark):
    rng = random.Random(1)

    def generate_amount() -> float:
        return round(
            rng.uniform(-1, 1) * 10 ** rng.randint(0, 11),
            rng.choice([0, 2, 2, 3, 3, 9]),
        )

    groups = [
        [generate_amount() for _ in range(size)] for size in [1, 2, 2, 4, 8, 50] * 100
    ]
    with localcontext(prec=60):
        sums = [sum(Decimal(repr(x)) for x in group) for group in groups]
        expected = [
            (round_to_cents(s), round_to_cents(s / len(group)), float(s))
            for s, group in zip(sums, groups)
        ]

    assert compute_tally_metrics(spark, groups) == expected


def test_ties_round_away_from_zero_and_near_ties_do_not(spark):
    groups = [
        [1.005],
        [-1.005],
        [0.1, 0.2, 0.005],
        [27.02, 27.03],
        [0.004999999999999999],
        [1e12, 0.005, -1e12],
    ]

    assert [row[:2] for row in compute_tally_metrics(spark, groups)] == [
        (1.01, 1.01),
        (-1.01, -1.01),
        (0.31, 0.1),
        (54.05, 27.03),
        (0.0, 0.0),
        (0.01, 0.0),
    ]


def test_aggregates_handle_null_large_and_non_finite_values(spark):
    groups = [[None], [1e30, 1.0], [math.inf, 1.0], [math.nan, 1.0]]
    null_metrics, large_metrics, inf_metrics, nan_metrics = compute_tally_metrics(
        spark, groups
    )

    assert null_metrics == (None, None, 0.0)
    assert large_metrics == pytest.approx((1e30, 5e29, 1e30))
    assert inf_metrics == (math.inf,) * 3
    assert all(map(math.isnan, nan_metrics))


def test_sum_to_cents_rounds_exact_row_sum(spark):
    rows = [
        (0.1, 0.2),
        (1.0, 0.005),
        (-1.0, -0.005),
        (2.675, 0.0),
        (1e11 + 0.125, -1e11),
        (1e20, 1.0),
        (None, 1.0),
    ]
    sums_df = spark.createDataFrame(rows, "a double, b double").select(
        exact.sum_to_cents(["a", "b"])
    )

    assert collect_tuples(sums_df) == [
        (0.3,),
        (1.01,),
        (-1.01,),
        (2.68,),
        (0.13,),
        (1e20,),
        (None,),
    ]


def test_percentage_rounds_exact_fraction(spark):
    df = spark.createDataFrame(
        [(1, 3200), (23, 160), (10**13 - 1, 32 * 10**15), (0, 0)],
        "part long, whole long",
    )
    result_df = df.select(
        *[exact.percentage("part", "whole", digits) for digits in (2, 4)]
    )

    assert collect_tuples(result_df) == [
        (0.03, 0.0313),
        (14.38, 14.375),
        (0.03, 0.0312),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("pickup", "dropoff", "seconds"),
    [
        ("2023-03-12 01:30:00", "2023-03-12 03:30:00", 7200),
        ("2023-03-12 02:30:00.9", "2023-03-12 02:30:31.1", 31),
        ("2022-11-06 00:30:00", "2022-11-06 02:30:00", 7200),
        ("1969-12-31 23:59:58.7", "1970-01-01 00:00:00.2", 2),
        ("2023-01-01 10:00:00.9", "2023-01-01 10:00:00.1", 0),
    ],
)
def test_duration_uses_whole_wall_clock_seconds(spark, pickup, dropoff, seconds):
    trips_df = make_df(
        spark, [make_trip(pickup) | {DROPOFF: datetime.fromisoformat(dropoff)}]
    )

    assert trips_df.select(clock.trip_seconds()).first()[0] == seconds


# Synthetic test inputs, including deliberately malformed strings.
@pytest.mark.parametrize(
    ("data_type", "readings"),
    [
        (
            INT,
            {
                " +002.9\t": 2,
                "-.5": 0,
                "7.": 7,
                "2147483647.99999999999999999": 2**31 - 1,
                "2147483648": None,
            },
        ),
        (
            INT,
            {
                "1e2": None,
                "２": None,
                "": None,
                "+": None,
                ".": None,
                "0" * 50 + "3": 3,
            },
        ),
        (
            DOUBLE,
            {
                "9.5e+00": 9.5,
                ".5": 0.5,
                "\v1\f": 1.0,
                "1e999": None,
                "NaN": None,
                "1f": None,
                "9,50": None,
            },
        ),
        (
            WALL_CLOCK,
            {
                "2018-08-02": datetime(2018, 8, 2),
                "2018-03-11T02:30:00": datetime(2018, 3, 11, 2, 30),
            },
        ),
        (
            INT,
            {
                "\r\n\v\f 4 \f": 4,
                "\x004": None,
                "4\x1f": None,
                "\xa04": None,
                "4 .5": None,
            },
        ),
        (
            DOUBLE,
            {
                "9" * 300: 1e300,
                "9" * 308: 1e308,
                "9" * 309: None,
                "\x001.5": None,
                "1.5\u2003": None,
            },
        ),
        (
            WALL_CLOCK,
            {
                "\v\f2018-08-02 \r\n": datetime(2018, 8, 2),
                "2018-08-02\x00": None,
                "2018-08-02T": None,
            },
        ),
        (
            WALL_CLOCK,
            {
                "2018-02-29": None,
                "0000-01-01": None,
                "2018-08-01 24:00:00": None,
                "2018-08-01 10:00": None,
            },
        ),
    ],
)
def test_text_is_parsed_strictly(spark, data_type, readings):
    text_df = spark.createDataFrame([(text,) for text in readings], "text string")

    assert (
        dict(
            collect_tuples(
                text_df.selectExpr("text", parse_text_sql("text", data_type))
            )
        )
        == readings
    )


def test_band_lower_bound_is_inclusive_in_column_and_sql_expressions(spark):
    miles_df = spark.createDataFrame(
        [(None,), (-1.0,), (1.0,), (9.99,), (10.0,), (math.nan,)], "miles double"
    )
    label_from_index = DISTANCE_BANDS.label(DISTANCE_BANDS.index("miles"))
    labels_df = miles_df.select(
        label_from_index, expr(DISTANCE_BANDS.label_sql("miles"))
    )
    expected = [
        "unknown",
        "00_<1_mile",
        "01_1_to_3_miles",
        "03_5_to_10_miles",
        "04_10_plus_miles",
        "04_10_plus_miles",
    ]

    assert collect_tuples(labels_df) == list(zip(expected, expected))
    with pytest.raises(ValueError, match="ascending"):
        Bands((2, 1), ("a", "b", "c"))


def test_months_are_zero_padded(spark):
    df = spark.createDataFrame([(5,), (12,), (None,)], "reference_month int")

    assert collect_tuples(df.selectExpr(PADDED_MONTH)) == [("05",), ("12",), (None,)]
    assert (
        spark.range(1).select(month_label(lit("0203-04-05").cast("date"))).first()[0]
        == "0203-04"
    )


def test_month_arguments_are_normalized_and_deduplicated():
    stored_periods = [Period(2022, 5), Period(2023, 2), Period(2023, 5)]

    assert make_periods("2023", ["05", 2, "5"]) == [Period(2023, 5), Period(2023, 2)]
    assert select_periods(stored_periods, 2023, ["05", 5, 12]) == [Period(2023, 5)]
    assert select_periods(stored_periods, None, [5]) == [
        Period(2022, 5),
        Period(2023, 5),
    ]
    assert select_periods(stored_periods, None, []) == stored_periods


@pytest.mark.parametrize("month", [0, 13, -1, "May", "", 1.5, None])
def test_parse_month_rejects_invalid_values(month):
    with pytest.raises(ValueError, match="1 to 12"):
        parse_month(month)
