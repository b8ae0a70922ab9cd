"""Iterative outlier removal (sigma clipping) on exact decimal values.

The input is scanned once to count each distinct value. Each pass aggregates those counts into narrow value buckets
(cells), whose number is bounded regardless of group size. One task then clips a group's buckets with exact integer
arithmetic while the clip bounds fall between buckets. Another pass is needed only when a bound falls inside a bucket.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructType

from farelake.operators.conform import union_all
from farelake.operators.joins import join_null_safe
from farelake.operators.ranks import value_bucket
from farelake.schemas import BIGINT, DOUBLE, INT, struct
from farelake.session import make_executor_function
from farelake.sources.scratch import checkpoint, checkpoint_and_measure

# A double prints with at most 18 digits. Squaring them as two 9-digit halves avoids decimal overflow for any count.
_DIGIT_SPLIT_BASE = 10**9
_DOUBLE_STRING_PATTERN = r"^(-?\d+)\.(\d+)(?:E(-?\d+))?$"

_PROGRESS_FIELDS = struct(value_count=BIGINT, clippings=INT)
_CLIP_RESULT_FIELDS = struct(
    kept_count=BIGINT,
    clipped_mean=DOUBLE,
    lowest_kept=DOUBLE,
    highest_kept=DOUBLE,
    settled=BooleanType(),
)


def sigma_clip(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    deviations: int = 3,
    resolution: int = 16_384,
) -> DataFrame:
    """Per group, drop values more than `deviations` population standard deviations from the mean until convergence.

    Returns `value_count`, `clippings` (iterations that dropped values), `kept_count`, `clipped_mean`, `lowest_kept`
    and `highest_kept`. The bucket `resolution` trades the number of passes against task size; results are unaffected.
    """
    schema = StructType(
        [
            *rows.select(*keys).schema.toNullable(),
            *_PROGRESS_FIELDS,
            *_CLIP_RESULT_FIELDS,
        ]
    )
    clip_group = make_executor_function(
        _clip_buckets, deviations=deviations, schema=to_arrow_schema(schema)
    )
    histogram = checkpoint(_digit_histogram(rows, keys, value_col))

    remaining = histogram.selectExpr(
        "*", "bigint(NULL) AS value_count", "0 AS clippings"
    )
    results = []
    while True:
        clipped = (
            _aggregate_buckets(remaining, keys, resolution)
            .groupBy(*keys)
            .applyInArrow(clip_group, schema)
        )
        group_stats, metrics = checkpoint_and_measure(
            clipped, unsettled=expr("count_if(NOT settled)")
        )
        results.append(group_stats.where("settled").drop("settled"))
        if not metrics["unsettled"]:
            return union_all(results)
        remaining = join_null_safe(
            histogram, group_stats.where("NOT settled"), keys
        ).where("value BETWEEN lowest_kept AND highest_kept")


def _digit_histogram(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count each distinct value and decompose its string representation into `digits` * 10 ** `exponent`."""
    integer_part, fraction_part, exponent = (
        f"regexp_extract(string(value), r'{_DOUBLE_STRING_PATTERN}', {i})"
        for i in (1, 2, 3)
    )
    return (
        rows.where(col(value_col).isNotNull())
        .groupBy(*keys, col(value_col).cast("double").alias("value"))
        .count()
        .selectExpr(
            "*",
            f"TRY_CAST({integer_part} || {fraction_part} AS BIGINT) AS digits",
            f"int(coalesce(nullif({exponent}, ''), '0')) - length({fraction_part}) AS exponent",
        )
    )


def _aggregate_buckets(
    histogram: DataFrame, keys: Sequence[str], resolution: int
) -> DataFrame:
    """Compute each bucket's count, min, max, sum of `digits` and the three partial terms of their sum of squares."""
    high = f"(digits div {_DIGIT_SPLIT_BASE})"
    low = f"(digits % {_DIGIT_SPLIT_BASE})"
    terms = {
        "total": "digits",
        "highs": f"{high} * {high}",
        "mixed": f"{high} * {low}",
        "lows": f"{low} * {low}",
    }
    return histogram.groupBy(
        *keys,
        *_PROGRESS_FIELDS.names,
        value_bucket("value", resolution).alias("cell"),
        "exponent",
    ).agg(
        expr("sum(count) AS count"),
        expr("min(value) AS lowest"),
        expr("max(value) AS highest"),
        *[
            expr(f"sum(CAST(count AS DECIMAL(18,0)) * ({term})) AS {name}")
            for name, term in terms.items()
        ],
    )


def _clip_buckets(cells: pa.Table, deviations: int, schema: pa.Schema) -> pa.Table:
    """Clip one group and return its result or, if it has not converged (`settled`), the bounds for the next pass."""
    counts, mins, maxs = (
        cells[name].to_numpy() for name in ("count", "lowest", "highest")
    )
    group = cells.slice(0, 1).to_pylist()[0]
    group["value_count"] = group["value_count"] or int(counts.sum())

    def build_result(
        count: int | None, mean: float | None, lower: float, upper: float
    ) -> pa.Table:
        stats = {
            "kept_count": count,
            "clipped_mean": mean,
            "lowest_kept": lower,
            "highest_kept": upper,
        }
        return pa.Table.from_pylist(
            [group | stats | {"settled": count is not None}], schema
        )

    if not (np.isfinite(mins) & np.isfinite(maxs)).all():
        lower, upper = float(np.sort(mins)[0]), float(maxs.max())
        return build_result(group["value_count"], lower + upper, lower, upper)

    unit, sums, sums_of_squares = _rescale_to_common_unit(cells)
    inlier_mask = np.ones(len(cells), bool)
    while True:
        count, value_range = int(counts[inlier_mask].sum()), (
            float(mins[inlier_mask].min()),
            float(maxs[inlier_mask].max()),
        )
        mean = sums[inlier_mask].sum() * unit / count
        threshold_squared = deviations**2 * (
            sums_of_squares[inlier_mask].sum() * unit**2 / count - mean**2
        )
        lower, upper = (
            _find_clip_bound(mean, threshold_squared, endpoint)
            for endpoint in value_range
        )
        if (lower, upper) == value_range:
            return build_result(count, float(mean), lower, upper)
        group["clippings"] += 1
        inside = (mins >= lower) & (maxs <= upper)
        outside = (maxs < lower) | (mins > upper)
        if (inlier_mask & ~inside & ~outside).any():
            return build_result(None, None, lower, upper)
        inlier_mask &= inside


def _rescale_to_common_unit(cells: pa.Table) -> tuple[Fraction, np.ndarray, np.ndarray]:
    """Return the group's smallest decimal unit, and each bucket's sum and sum of squares as integers at that scale."""
    exponent, total, highs, mixed, lows = (
        np.array([int(value) for value in cells[name].to_pylist()], object)
        for name in ("exponent", "total", "highs", "mixed", "lows")
    )
    scale = 10 ** (exponent - exponent.min())
    return (
        Fraction(10) ** exponent.min(),
        total * scale,
        (highs * _DIGIT_SPLIT_BASE**2 + 2 * mixed * _DIGIT_SPLIT_BASE + lows)
        * scale**2,
    )


def _find_clip_bound(
    mean: Fraction, threshold_squared: Fraction, endpoint: float
) -> float:
    """Bisect from `mean` to `endpoint` for the farthest double whose decimal value is within the clip threshold."""

    def is_within_threshold(value: float) -> bool:
        return (Fraction(repr(value)) - mean) ** 2 <= threshold_squared

    if is_within_threshold(endpoint):
        return endpoint
    inside, outside = float(mean), endpoint
    while (midpoint := inside / 2 + outside / 2) not in (inside, outside):
        inside, outside = (
            (midpoint, outside) if is_within_threshold(midpoint) else (inside, midpoint)
        )
    return inside
