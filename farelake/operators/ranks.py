"""Exact order statistics and running totals that never sort a whole group in one task.

Both split the sort order into range buckets (the `slice` column), aggregate each bucket, and then work within buckets.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, expr, lit, when

from farelake.operators.joins import broadcast_if_small, join_null_safe
from farelake.sources.scratch import checkpoint

Position = Callable[[Column], Column]


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division that stays exact for counts too large for a double."""
    return call_function("div", dividend, lit(divisor))


def quantile_position(numerator: int, denominator: int) -> Position:
    """Return a function mapping a group's count to the quantile's rank, `ceil(count * numerator / denominator)`."""
    return lambda count: integer_divide(
        count * numerator + (denominator - 1), denominator
    )


def value_bucket(value_expr: str, resolution: int) -> Column:
    """Return a log-scale bucket ID that is non-decreasing in the SQL expression `value_expr`.

    A bucket's relative width is about 1/`resolution`, so all doubles fit in at most 1420 x `resolution` buckets.
    """
    return expr(
        f"signum({value_expr}) * rint(ln(abs({value_expr}) + 1D) * {resolution})"
    )


def cumulative_bucket_counts(bucketed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exclusive (`before`) and inclusive (`through`) cumulative counts per bucket, and group `value_count`."""
    group_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("count").over(group_window.orderBy("slice"))
    return (
        bucketed.groupBy(*keys, "slice")
        .count()
        .select(
            *keys,
            "slice",
            (cumulative_count - col("count")).alias("before"),
            cumulative_count.alias("through"),
            F.sum("count").over(group_window).alias("value_count"),
        )
    )


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
    resolution: int = 64,
) -> DataFrame:
    """Return each group's `value_count` and the exact values at `positions` among its ascending non-null values.

    A position maps the group's count to a 1-based rank. The first scan finds the bucket containing each rank; the
    second counts distinct values in those buckets only. Both shuffle only aggregates, so skewed groups and values
    are safe. Use a low `resolution` for many small groups and a high one for a few large groups.
    """
    bucketed = df.filter(col(value_col).isNotNull()).select(
        *keys, value_col, value_bucket(value_col, resolution).alias("slice")
    )
    target_ranks = {
        name: position(col("value_count")) for name, position in positions.items()
    }
    contains_rank = lit(False)
    for rank in target_ranks.values():
        contains_rank |= (col("before") < rank) & (rank <= col("through"))
    target_buckets = broadcast_if_small(
        cumulative_bucket_counts(bucketed, keys).filter(contains_rank).drop("through")
    )

    bucket_keys = [*keys, "slice"]
    histogram = (
        join_null_safe(bucketed, target_buckets, bucket_keys)
        .groupBy(*bucket_keys, "before", "value_count", value_col)
        .count()
    )
    cumulative_count = col("before") + F.sum("count").over(
        Window.partitionBy(*bucket_keys).orderBy(value_col)
    )
    agg_exprs = [
        F.min(when(col("reached") >= rank, col(value_col))).alias(name)
        for name, rank in target_ranks.items()
    ]
    return (
        histogram.withColumn("reached", cumulative_count)
        .groupBy(*keys, "value_count")
        .agg(*agg_exprs)
    )


def running_totals(
    df: DataFrame,
    bucket_id: Column,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running total for each of `measures`, and its grand total as `<name>_overall`.

    `bucket_id` must be non-null and non-decreasing along `order_by`. The unpartitioned window sees one row per bucket.
    """
    bucketed = checkpoint(df.withColumns({"slice": bucket_id, **measures}))
    bucket_window = Window.orderBy("slice")
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy("slice")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            "slice",
            *[
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"{name}_before"
                )
                for name in measures
            ],
            *[
                F.sum(name).over(full_window).alias(f"{name}_overall")
                for name in measures
            ],
        )
    )
    running_window = (
        Window.partitionBy("slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.join(offsets, "slice")
        .withColumns(
            {
                name: col(f"{name}_before") + F.sum(name).over(running_window)
                for name in measures
            }
        )
        .drop("slice", *[f"{name}_before" for name in measures])
    )
