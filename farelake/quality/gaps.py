"""Detect time gaps in which a vendor reported no trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, floor, lag, when

from farelake.functions.clock import MINUTES_PER_DAY, epoch_minute, seconds_between
from farelake.functions.months import PICKED_UP_IN_PERIOD
from farelake.operators.joins import broadcast_if_small
from farelake.operators.ranks import running_totals
from farelake.schemas import PICKUP, VENDOR
from farelake.sources.scratch import checkpoint

_GAP_COLUMNS = (VENDOR, "gap_start", "gap_end", "gap_minutes")


def reporting_gaps(trips: DataFrame, longer_than_minutes: int = 60) -> DataFrame:
    """Find gaps over the threshold between a vendor's consecutive pickups, and count other vendors' trips in each.

    Pickups outside their source file's month are ignored, so a bad date cannot create a decades-long gap.

    Gaps are detected from per-minute aggregates to avoid sorting each vendor's pickups. The trip count within a gap is
    the difference of two cumulative counts, so row-level data is needed only for the minutes at its boundaries.
    """
    pickups = trips.filter(f"{VENDOR} IS NOT NULL AND {PICKED_UP_IN_PERIOD}").select(
        VENDOR, PICKUP, epoch_minute(PICKUP).alias("minute")
    )
    minute_stats = checkpoint(
        pickups.groupBy(VENDOR, "minute").agg(
            F.min(PICKUP).alias("first"),
            F.max(PICKUP).alias("last"),
            count("*").alias("trips"),
        )
    )
    boundaries = _find_gaps(minute_stats, longer_than_minutes).select(
        *_GAP_COLUMNS, explode(array("gap_start", "gap_end")).alias(PICKUP)
    )
    counts = _cumulative_pickup_counts(
        pickups, minute_stats, boundaries.select(epoch_minute(PICKUP).alias("minute"))
    )
    # A vendor has no pickups strictly inside its own gap, so all trips there belong to other vendors.
    signed_count = when(
        col(PICKUP) == col("gap_end"), col("through") - col("count")
    ).otherwise(-col("through"))
    return (
        boundaries.join(counts, PICKUP)
        .groupBy(*_GAP_COLUMNS)
        .agg(F.sum(signed_count).alias("other_vendor_trips"))
    )


def _find_gaps(minute_stats: DataFrame, longer_than_minutes: int) -> DataFrame:
    """Find each vendor's gaps using time buckets of `longer_than_minutes` minutes.

    A gap cannot fit inside one bucket, so it runs from one bucket's last pickup to the next non-empty bucket's first.
    """
    buckets = minute_stats.groupBy(
        VENDOR, floor(col("minute") / longer_than_minutes)
    ).agg(F.min("first").alias("gap_end"), F.max("last").alias("last"))
    gap_seconds = seconds_between(col("gap_start"), col("gap_end"))
    return (
        buckets.withColumn(
            "gap_start", lag("last").over(Window.partitionBy(VENDOR).orderBy("gap_end"))
        )
        .filter(gap_seconds > 60 * longer_than_minutes)
        .withColumn("gap_minutes", gap_seconds.cast("double") / 60)
    )


def _cumulative_pickup_counts(
    pickups: DataFrame, minute_stats: DataFrame, target_minutes: DataFrame
) -> DataFrame:
    """Return the trip `count` and inclusive running total (`through`) for each pickup time in `target_minutes`."""
    minute_totals = minute_stats.groupBy("minute").agg(F.sum("trips").alias("trips"))
    day = floor(col("minute") / MINUTES_PER_DAY)
    offsets = (
        running_totals(minute_totals, day, ["minute"], {"so_far": col("trips")})
        .join(target_minutes, "minute", "left_semi")
        .select("minute", (col("so_far") - col("trips")).alias("earlier"))
    )
    pickup_counts = (
        pickups.join(broadcast_if_small(offsets), "minute")
        .groupBy("minute", "earlier", PICKUP)
        .count()
    )
    running_count = F.sum("count").over(Window.partitionBy("minute").orderBy(PICKUP))
    return pickup_counts.select(
        PICKUP, "count", (col("earlier") + running_count).alias("through")
    )
