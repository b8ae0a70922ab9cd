"""Helpers that add group totals to each row for share-of-total calculations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def total_by_window(
    rows: DataFrame, keys: Sequence[str], amount: str, name: str
) -> DataFrame:
    """Add the sum of `amount` over a window partitioned by `keys`, in one pass. Null keys form their own group.

    Each group is processed by a single task, so use this on pre-aggregated rows.
    """
    return rows.withColumn(name, F.sum(amount).over(Window.partitionBy(*keys)))


def total_by_join(
    rows: DataFrame, keys: Sequence[str], amount: str, name: str
) -> DataFrame:
    """Add group totals with an inner join, for groups too large for one task. Rows with null keys are dropped."""
    return rows.join(rows.groupBy(*keys).agg(F.sum(amount).alias(name)), list(keys))
