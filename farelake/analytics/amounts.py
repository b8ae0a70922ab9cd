"""Outlier-robust statistics of the total amount per period and distance band."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, when

from farelake.functions.bands import DISTANCE_BANDS
from farelake.operators.clipping import sigma_clip
from farelake.operators.ranks import Position, values_at_ranks, integer_divide
from farelake.periods import PERIOD

_GROUP_KEYS = (*PERIOD, "band")


def amount_percentiles(
    trips: DataFrame, percents: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute exact percentiles of the total amount, interpolating linearly between adjacent values."""

    def rank_position(percent: int, round_up: bool) -> Position:
        return (
            lambda count: integer_divide(
                (count - 1) * percent + (99 if round_up else 0), 100
            )
            + 1
        )

    positions = {
        f"below_{percent}": rank_position(percent, False) for percent in percents
    }
    positions |= {
        f"above_{percent}": rank_position(percent, True) for percent in percents
    }
    percentiles = []
    for percent in percents:
        lower = col(f"below_{percent}")
        upper = col(f"above_{percent}")
        frac = pmod((col("value_count") - 1) * percent, 100) / 100
        percentiles.append(
            when(lower == upper, lower)
            .otherwise(lower + frac * (upper - lower))
            .alias(f"p{percent}")
        )
    return values_at_ranks(
        _with_distance_band(trips), _GROUP_KEYS, "total_amount", positions
    ).select(
        *PERIOD,
        DISTANCE_BANDS.label("band").alias("distance_bucket"),
        col("value_count").alias("priced_trips"),
        *percentiles,
    )


def clipped_mean_amount(trips: DataFrame, deviations: int = 3) -> DataFrame:
    """Compute the mean amount after sigma clipping to convergence, which removes meter faults and reversals."""
    return sigma_clip(
        _with_distance_band(trips), _GROUP_KEYS, "total_amount", deviations
    ).select(
        *PERIOD,
        DISTANCE_BANDS.label("band").alias("distance_bucket"),
        col("value_count").alias("priced_trips"),
        col("clippings").alias("rounds"),
        col("kept_count").alias("kept_trips"),
        "clipped_mean",
        "lowest_kept",
        "highest_kept",
    )


def _with_distance_band(trips: DataFrame) -> DataFrame:
    return trips.withColumn("band", DISTANCE_BANDS.index("trip_distance"))
