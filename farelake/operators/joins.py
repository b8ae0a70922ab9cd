"""Helpers for joining a large table to one that is usually, but not always, small enough to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from farelake.functions.text import quoted
from farelake.sources.scratch import checkpoint_and_measure

BROADCAST_LIMIT_SETTING = "spark.farelake.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint one side of a join and add a broadcast hint only if its measured size is within the limit.

    The planner can only estimate the size of an aggregate, and adaptive query execution (AQE) learns it only after
    the other side has been shuffled. Above the limit, a sort-merge join is used and AQE handles skewed keys.
    """
    checkpointed, can_broadcast = _checkpoint_and_check_size(df)
    return broadcast(checkpointed) if can_broadcast else checkpointed.hint("merge")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Reduce a later shuffle by dropping most rows whose `keys` are not in `keys_df`. Matching rows are always kept.

    Only key hashes are broadcast for the semi join. If they exceed the broadcast limit, `df` is returned unfiltered.
    """
    key_hash = xxhash64(*keys)
    hashes, can_broadcast = _checkpoint_and_check_size(
        keys_df.select(key_hash.alias("wanted_hash")).distinct()
    )
    return (
        df.join(broadcast(hashes), key_hash == col("wanted_hash"), "left_semi")
        if can_broadcast
        else df
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared `keys` using null-safe equality, keeping the key columns from `left`."""
    right_keys = {key: f"right_{key}" for key in keys}
    condition = expr(
        " AND ".join(
            f"{quoted(key)} <=> {quoted(right_key)}"
            for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _checkpoint_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed DataFrame and whether its size is within the broadcast limit."""
    if not all(isinstance(field.dataType, AtomicType) for field in df.schema):
        raise ValueError("Only flat rows can be measured")
    row_size = lit(8 * (len(df.columns) + 1))
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_size += coalesce(octet_length(field.name), lit(0))
    checkpointed, metrics = checkpoint_and_measure(df, size=F.sum(row_size))
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return checkpointed, metrics["size"] <= limit
