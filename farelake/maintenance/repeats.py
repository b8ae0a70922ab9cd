"""Deduplicate trips within and across source files."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    floor,
    lit,
    pmod,
    when,
)

from farelake.functions.months import month_text, period_number
from farelake.periods import MONTH, PERIOD, YEAR, Period
from farelake.schemas import TRIP_COLUMNS
from farelake.session import spread
from farelake.sources.storage import join
from farelake.sources.stored import PeriodTable

_MONTHS_PER_MASK = 64

# Nearly every trip is unique, so the aggregation holds all of a task's input in memory, at about 250 bytes per trip.
_TRIPS_PER_TASK = 500_000


def distinct_trips(trips: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Deduplicate trips, keeping each one's earliest period and counting its `copies` and distinct `periods`.

    The `periods` argument lists the periods present in `trips`. A distinct count would shuffle the whole table a second
    time, so each period sets a bit in a bitmask instead, which supports map-side aggregation like a sum.
    """
    period_num = col("period_number")
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(period_num, _MONTHS_PER_MASK)
    )
    n_periods = lit(0).cast("bigint")
    for mask_idx in sorted({period.number // _MONTHS_PER_MASK for period in periods}):
        n_periods += bit_count(
            bit_or(
                when(floor(period_num / _MONTHS_PER_MASK) == mask_idx, bit).otherwise(0)
            )
        )
    return (
        trips.withColumn("period_number", period_number())
        .groupBy(*TRIP_COLUMNS)
        .agg(
            floor(F.min(period_num) / 12).cast("int").alias(YEAR),
            month_text(pmod(F.min(period_num), 12) + 1).alias(MONTH),
            F.count("*").alias("copies"),
            n_periods.alias("periods"),
        )
    )


def store_distinct_trips(trips: DataFrame, output_dir: str) -> PeriodTable:
    """Write `distinct_trips` to `<output_dir>/distinct_trips`, partitioned by period. The source is not modified.

    The number of aggregation tasks scales with the row count to keep task size bounded.
    """
    counts = {
        Period.of(*period): count
        for *period, count in trips.groupBy(*PERIOD).count().collect()
    }
    periods = sorted(counts)
    with spread(trips, math.ceil(sum(counts.values()) / _TRIPS_PER_TASK)) as df:
        # After the aggregation every task holds trips from every period, so rebalance to avoid many small files.
        deduplicated = distinct_trips(df, periods).hint("rebalance", YEAR, MONTH)
        table = PeriodTable(
            trips.sparkSession, join(output_dir, "distinct_trips"), deduplicated.schema
        )
        table.write(deduplicated, periods=periods)
    return table
