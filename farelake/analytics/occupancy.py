"""Trip concurrency analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, min_by, posexplode, struct

from farelake.functions.clock import MINUTES_PER_DAY, epoch_minute
from farelake.operators.joins import broadcast_if_small
from farelake.operators.ranks import running_totals
from farelake.schemas import DROPOFF, PICKUP


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return each pickup date's trip count, peak concurrency at any pickup, and the time that peak was first reached.

    A trip is active over the half-open interval [pickup, dropoff), which may span midnight. A sweep line over all
    events would require a global sort. Instead, per-minute counts identify the candidate minutes for each daily peak,
    and only those are swept, each in its own window partition.
    """
    events = (
        trips.filter(col(DROPOFF) > col(PICKUP))
        .select(posexplode(array(PICKUP, DROPOFF)).alias("is_end", "time"))
        .withColumn("minute", epoch_minute("time"))
    )
    count_exprs = (
        F.sum(1 - col("is_end")).alias("starts"),
        F.sum("is_end").alias("ends"),
    )
    candidates = broadcast_if_small(
        _peak_candidate_minutes(events.groupBy("minute").agg(*count_exprs))
    )

    counts_by_time = (
        events.join(candidates, "minute")
        .groupBy(*candidates.columns, "time")
        .agg(*count_exprs)
    )
    running_delta = F.sum(col("starts") - col("ends")).over(
        Window.partitionBy("minute").orderBy("time")
    )
    return (
        counts_by_time.withColumn("under_way", col("opening") + running_delta)
        .filter("starts > 0")
        .groupBy(col("time").cast("date").alias("pickup_date"), "started_trips")
        .agg(
            F.max("under_way").alias("peak_trips"),
            min_by("time", struct(-col("under_way"), "time")).alias("peak_time"),
        )
    )


def _peak_candidate_minutes(minute_counts: DataFrame) -> DataFrame:
    """Return the minutes that could contain a daily peak, with the active trip count at their start as `opening`.

    Concurrency at a minute's last pickup is at least its closing count, which gives a lower bound on the daily peak.
    A minute is pruned if, even ignoring its dropoffs, it stays below the closing count of another minute with a pickup.
    """
    starts = col("starts")
    ends = col("ends")
    closing = col("closing")
    day = floor(col("minute") / MINUTES_PER_DAY)
    by_day = Window.partitionBy(day)
    return (
        running_totals(minute_counts, day, ["minute"], {"closing": starts - ends})
        .filter(starts > 0)
        .withColumns(
            {
                "started_trips": F.sum(starts).over(by_day),
                "highest_close": F.max(closing).over(by_day),
            }
        )
        .filter(closing + ends >= col("highest_close"))
        .select("minute", "started_trips", (closing + ends - starts).alias("opening"))
    )
