"""Assign global row numbers without moving all rows to a single partition."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright
from pyspark.sql.types import StructType

from farelake.llm.columns import private_name
from farelake.operators.joins import broadcast_if_small
from farelake.session import create_local_df
from farelake.sources.scratch import staged

# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def with_position(df: DataFrame, order_by: list[str], position_col: str) -> DataFrame:
    """Add a zero-based row number sorted by `order_by`. Partitions are numbered locally; only their sizes are collected.

    Rows that tie on `order_by` land in the same partition, so end it with a materialised tiebreaker column.
    """
    row_id_col = private_name()
    partition_col = private_name()
    offset_col = private_name()
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = staged(sorted_df.withColumn(row_id_col, monotonically_increasing_id()))
    numbered = numbered.withColumn(partition_col, shiftright(row_id_col, _ROW_BITS))
    partition_sizes = dict(sorted(numbered.groupBy(partition_col).count().collect()))
    offsets = list(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    )
    offsets = create_local_df(
        df.sparkSession,
        offsets,
        StructType.fromDDL(f"{partition_col} long, {offset_col} long"),
    )
    with_offsets = numbered.join(broadcast_if_small(offsets), partition_col)
    return with_offsets.withColumn(
        position_col, col(offset_col) + col(row_id_col) % 2**_ROW_BITS
    ).drop(row_id_col, partition_col, offset_col)
