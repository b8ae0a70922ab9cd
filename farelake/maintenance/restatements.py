"""Track restatements of monthly KPIs after the month has closed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead

from farelake.functions import exact
from farelake.maintenance.corrections import CORRECTION_KEY, IS_VOID, latest_submissions
from farelake.operators.joins import broadcast_if_small, join_null_safe
from farelake.periods import PERIOD


def restatement_history(trips: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return the trip count and revenue deltas and their end-of-day totals per period and submission date.

    The row with a null `as_of` is the month as originally delivered, and a month's last row matches the merged table.
    This gives point-in-time totals without storing snapshots or replaying old state:
    each trip version is added on the day it was received and subtracted on the day it was superseded.
    """
    daily_deltas = (
        _versions(trips, submissions)
        .selectExpr(
            *PERIOD,
            "total_amount",
            "stack(2, came, trips, went, -trips) AS (as_of, effect)",
        )
        .filter("as_of IS NOT NULL OR effect > 0")
        .groupBy(*PERIOD, "as_of")
        .agg(
            F.sum("effect").alias("trips_change"),
            exact.sum_state("total_amount", times="effect").alias("amounts"),
        )
    )
    running_window = Window.partitionBy(*PERIOD).orderBy("as_of")
    return daily_deltas.withColumn(
        "amounts_so_far", exact.add("amounts", running_window)
    ).select(
        *PERIOD,
        "as_of",
        "trips_change",
        exact.total_or_zero("amounts", 2).alias("revenue_change"),
        F.sum("trips_change").over(running_window).alias("total_trips"),
        exact.total_or_zero("amounts_so_far", 2).alias("total_revenue"),
    )


def _versions(trips: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return each trip version with its validity dates (`came` to `went`) and `trips` count: 1, or 0 for a void."""
    dated = submissions.withColumn("came", col("received_at").cast("date"))
    first_changes = broadcast_if_small(
        dated.groupBy(*CORRECTION_KEY).agg(F.min("came").alias("went"))
    )
    originals = join_null_safe(trips, first_changes, CORRECTION_KEY, "left")
    # Deduplicate to one submission per trip and day first, so each window partition is bounded by the number of days.
    submitted = latest_submissions(dated, per=(*CORRECTION_KEY, "came")).withColumn(
        "went", lead("came").over(Window.partitionBy(*CORRECTION_KEY).orderBy("came"))
    )
    return originals.selectExpr(
        *PERIOD, "total_amount", "date(NULL) AS came", "went", "1 AS trips"
    ).union(
        submitted.selectExpr(
            *PERIOD, "total_amount", "came", "went", f"IF({IS_VOID}, 0, 1)"
        )
    )
