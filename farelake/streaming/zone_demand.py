"""Sliding-window pickups and revenue per zone, updated incrementally without a state store.

Lateness is unbounded, so windows never close and a state store would grow indefinitely. Instead, each micro-batch
appends half-hour partial aggregates to a journal, from which the affected days are recomputed. A replayed batch
overwrites its own partial aggregates, so nothing is double-counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farelake.functions import exact
from farelake.functions.months import period_from
from farelake.lake import Lake
from farelake.periods import Period
from farelake.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    ORIGIN,
    PERIOD_FIELDS,
    PICKUP,
    TEXT,
    WALL_CLOCK,
    Dataset,
    struct,
)
from farelake.sources.parquet import write_partitions
from farelake.sources.scratch import checkpoint
from farelake.sources.storage import join
from farelake.sources.stored import OVERWRITE
from farelake.streaming.feeds import for_each_batch
from farelake.streaming.journal import Journal

# Partition columns: the period and date of the window start.
_DAY_FIELDS = StructType([*PERIOD_FIELDS, *struct(window_date=DATE)])
_WINDOW_FIELDS = struct(
    window_start=WALL_CLOCK, window_end=WALL_CLOCK, PULocationID=BIGINT, Borough=TEXT
)

ZONE_DEMAND = Dataset(
    "gold_zone_demand",
    StructType(
        [
            *_WINDOW_FIELDS,
            *struct(total_trips=BIGINT, total_revenue=DOUBLE),
            *_DAY_FIELDS,
        ]
    ),
)
_TALLY_SCHEMA = StructType(
    [
        *struct(
            half_hour=WALL_CLOCK,
            PULocationID=BIGINT,
            total_trips=BIGINT,
            amounts=exact.SUM_STATE_TYPE,
        ),
        *_DAY_FIELDS,
    ]
)

_WINDOW_STARTS = "array(half_hour, half_hour - INTERVAL 30 MINUTES)"


def stream_zone_demand(
    trips: DataFrame, zones: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Aggregate pickups over one-hour windows sliding every 30 minutes. Each batch overwrites only affected days."""
    table = lake.gold(ZONE_DEMAND)
    checkpoint_dir = lake.progress("zone_demand")
    journal = Journal(join(checkpoint_dir, "tallies"), _TALLY_SCHEMA)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        partial_aggs = checkpoint(_aggregate_half_hours(batch_df))
        journal.write(partial_aggs, batch_id)
        partitions = (
            partial_aggs.selectExpr(*PERIOD_FIELDS.names, "string(window_date)")
            .distinct()
            .collect()
        )
        date_literals = ", ".join(f"DATE '{day}'" for *_, day in partitions) or "NULL"
        stored_aggs = journal.entries(
            batch_df.sparkSession, [Period.of(*period) for *period, _ in partitions]
        )
        window_aggs = _aggregate_windows(
            stored_aggs.filter(f"window_date IN ({date_literals})"), zones
        )
        write_partitions(window_aggs, table.path, *_DAY_FIELDS.names, mode=OVERWRITE)

    return for_each_batch(
        trips.select(PICKUP, ORIGIN, "total_amount"), upsert, checkpoint_dir, every
    )


def _aggregate_half_hours(trips: DataFrame) -> DataFrame:
    """Compute partial aggregates per zone and half hour.

    A day's first half hour also falls in the previous day's last window, so it is emitted for both dates.
    """
    return (
        trips.dropna(subset=[PICKUP, ORIGIN])
        .groupBy(window(PICKUP, "30 minutes").start.alias("half_hour"), ORIGIN)
        .agg(
            count("*").alias("total_trips"),
            exact.sum_state("total_amount").alias("amounts"),
        )
        .withColumn(
            "window_date",
            expr(f"explode(array_distinct(CAST({_WINDOW_STARTS} AS ARRAY<DATE>)))"),
        )
        .withColumns(period_from("year(window_date)", "month(window_date)"))
    )


def _aggregate_windows(partial_aggs: DataFrame, zones: DataFrame) -> DataFrame:
    """Merge half-hour partial aggregates into one-hour sliding windows.

    The aggregation and the write share one shuffle by day. A day has at most 49 input rows per zone and batch.
    """
    return (
        partial_aggs.repartition(*_DAY_FIELDS.names)
        .withColumn("window_start", expr(f"explode({_WINDOW_STARTS})"))
        .filter("date(window_start) = window_date")
        .groupBy(*_DAY_FIELDS.names, "window_start", ORIGIN)
        .agg(
            F.sum("total_trips").alias("total_trips"),
            exact.add("amounts").alias("amounts"),
        )
        .join(zones.select(col("LocationID").alias(ORIGIN), "Borough"), ORIGIN, "left")
        .withColumn("window_end", expr("window_start + INTERVAL 1 HOUR"))
        .withColumn("total_revenue", exact.total_or_zero("amounts", 2))
        .select(*ZONE_DEMAND.schema.names)
    )
