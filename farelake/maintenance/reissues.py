"""Diff and load months that the source republishes, possibly with a newer schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit

from farelake.functions import clock, exact
from farelake.functions.months import in_periods, period_literals
from farelake.lake import Lake
from farelake.operators.conform import union_with_schema_merge
from farelake.periods import PERIOD, Period
from farelake.plans.silver import load_silver
from farelake.schemas import TRIP_COLUMNS
from farelake.sources.landing import read_file
from farelake.sources.stored import collect_periods


def compare_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return unchanged, removed and added row counts and the revenue change per period and pickup date.

    Rows are compared on the trip columns common to both versions, counting duplicates, so a corrected trip is one
    removal and one addition. Both sides are counted in one aggregation because a join would fan out on duplicates.
    """
    common_names = {name.lower() for name in old.columns} & {
        name.lower() for name in new.columns
    }
    compare_cols = [name for name in TRIP_COLUMNS if name.lower() in common_names]
    combined = union_with_schema_merge(
        [old.withColumn("is_new", lit(False)), new.withColumn("is_new", lit(True))]
    )
    row_counts = combined.groupBy(*PERIOD, *compare_cols).agg(
        count_if(~col("is_new")).alias("before"), count_if("is_new").alias("after")
    )
    before = col("before")
    after = col("after")
    unchanged = least("before", "after")
    daily_diff = row_counts.groupBy(
        *PERIOD, clock.pickup_date().alias("pickup_date")
    ).agg(
        F.sum(unchanged).alias("unchanged_rows"),
        F.sum(before - unchanged).alias("removed_rows"),
        F.sum(after - unchanged).alias("added_rows"),
        exact.sum_state("total_amount", times="after - before").alias("revenue_change"),
    )
    return daily_diff.withColumn(
        "revenue_change", exact.total_or_zero("revenue_change", 2)
    )


def compare_with_bronze(lake: Lake, period: Period, path: str) -> DataFrame:
    """Run `compare_versions` on a stored bronze month and the republished Parquet file at `path`."""
    lake.bronze.require([period])
    reissue = read_file(lake.spark, path).withColumns(period_literals(period))
    return compare_versions(lake.bronze.read_periods([period]), reissue)


def accept_reissue(lake: Lake, reissue: DataFrame) -> list[Period]:
    """Overwrite the silver partitions covered by `reissue`, and return their periods for a gold refresh."""
    load_silver(lake, reissue)
    return collect_periods(reissue)


def totals_after_reissue(
    silver: DataFrame, replaced_periods: Sequence[Period]
) -> DataFrame:
    """Return each period's replaced flag, row count, revenue and airport fees (a column that reissues rename)."""
    sum_cols = {"total_revenue": "total_amount", "airport_fees": "airport_fee"}
    return (
        silver.groupBy(*PERIOD)
        .agg(
            in_periods(replaced_periods).alias("replaced"),
            count("*").alias("row_count"),
            *[exact.sum_state(column).alias(name) for name, column in sum_cols.items()],
        )
        .withColumns({name: exact.total(name, 2) for name in sum_cols})
    )
