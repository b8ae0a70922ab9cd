"""Repartition trips by event time (pickup month) instead of their source file's month."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, month, year

from farelake.functions import clock, exact
from farelake.functions.months import (
    PICKED_UP_IN_PERIOD,
    month_label,
    period_label,
    period_number,
)
from farelake.periods import PERIOD
from farelake.sources.parquet import replace_folder
from farelake.sources.storage import join


def partition_by_pickup_month(trips: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite `<output_dir>/trips_by_pickup_month` with `trips`, partitioned by `pickup_month`, and read it back.

    Trips without a pickup time go to the null partition. Nearly all trips fall in their source file's month and are
    written without a shuffle. Only out-of-period trips are shuffled, so that each task does not write a tiny file to
    every month that appears in a bad timestamp.
    """
    is_in_period = expr(f"{PICKED_UP_IN_PERIOD} IS TRUE")
    in_period_trips = trips.filter(is_in_period).withColumn(
        "pickup_month", period_label()
    )
    out_of_period_trips = trips.filter(~is_in_period).withColumn(
        "pickup_month", month_label(clock.pickup_date())
    )
    combined = in_period_trips.union(
        out_of_period_trips.hint("rebalance", "pickup_month")
    )
    return replace_folder(
        combined, join(output_dir, "trips_by_pickup_month"), "pickup_month"
    )


def arrival_delays(trips: DataFrame) -> DataFrame:
    """Return the arrival delay in months, trip count and revenue per period and pickup month."""
    month_start = col("pickup_month").try_cast("date")
    return (
        trips.groupBy(*PERIOD, "pickup_month")
        .agg(
            (period_number() - (year(month_start) * 12 + month(month_start) - 1)).alias(
                "months_late"
            ),
            count("*").alias("total_trips"),
            exact.sum_state("total_amount").alias("total_revenue"),
        )
        .withColumn("total_revenue", exact.total("total_revenue", 2))
    )
