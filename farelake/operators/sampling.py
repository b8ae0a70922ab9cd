"""Deterministic, exact-size stratified sampling for rows without a unique key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    floor,
    least,
    lit,
    raise_error,
    row_number,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from farelake.operators.joins import broadcast_if_small, join_null_safe
from farelake.operators.ranks import quantile_position, cumulative_bucket_counts
from farelake.sources.scratch import checkpoint

_COPIES_PER_CHUNK = 10_000


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    one_in_n: int,
    seed: int,
    bucket_size: int = 100_000,
) -> DataFrame:
    """Sample exactly 1/`one_in_n` of each stratum's rows, rounded up, and add `stratum_rows` and `weight`.

    Each row gets a sort key (`ticket`) between 0 and its stratum's size, hashed from the seed, its values and its
    index among its duplicates, and the lowest keys are selected. The sample is therefore independent of row order and
    partitioning, and duplicates are sampled independently. Only candidates below a cutoff are ranked, per bucket.

    Duplicates are counted by hash alone. A second scan then fetches the candidate rows, so the number of full rows
    shuffled stays close to the sample size.
    """
    stratum_size = col("stratum_rows")
    sample_size = quantile_position(1, one_in_n)(stratum_size)
    content_hash = xxhash64(lit(seed), *df.columns)

    def sort_key(copy_index: Column) -> Column:
        return (
            xxhash64("content_hash", copy_index.cast("bigint")) / 2.0**64 + 0.5
        ) * stratum_size

    def is_candidate(copy_index: Column) -> Column:
        # The probability of too few candidates is below e ** -50 (Chernoff bound); the job fails if that happens.
        return sort_key(copy_index) <= sample_size + 10 * sqrt(sample_size) + 100

    stratum_sizes = broadcast_if_small(
        df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    )
    hashed = join_null_safe(df, stratum_sizes, strata).withColumn(
        "content_hash", content_hash
    )
    copy_index = col("copy")
    duplicate_counts = hashed.groupBy("content_hash", stratum_size).agg(
        (count("*") - 1).alias("copy")
    )
    may_have_candidate = when(copy_index >= _COPIES_PER_CHUNK, True).when(
        copy_index > 0, exists(sequence(lit(1), copy_index), is_candidate)
    )
    candidate_duplicates = (
        duplicate_counts.filter(may_have_candidate)
        .select("content_hash")
        .distinct()
        .withColumn("later", lit(True))
    )
    prefiltered = hashed.join(
        broadcast_if_small(candidate_duplicates), "content_hash", "left"
    )
    prefiltered = prefiltered.filter(is_candidate(lit(0)) | col("later"))
    deduplicated = prefiltered.groupBy(*df.columns, stratum_size, "content_hash").agg(
        (count("*") - 1).alias("copy")
    )
    candidates = _all_copies(checkpoint(deduplicated)).filter(is_candidate(copy_index))
    bucketed = checkpoint(
        candidates.withColumns(
            {
                "ticket": sort_key(copy_index),
                "slice": floor(sort_key(copy_index) / bucket_size),
            }
        )
    )

    bucket_keys = [*strata, "slice"]
    rank = col("before") + row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("ticket", *df.columns)
    )
    max_rank = when(col("value_count") >= sample_size, sample_size).otherwise(
        raise_error("Draw again with another seed")
    )
    return (
        join_null_safe(
            bucketed, cumulative_bucket_counts(bucketed, strata), bucket_keys
        )
        .withColumn("place", rank)
        .filter(col("place") <= max_rank)
        .select(*df.columns, stratum_size, (stratum_size / sample_size).alias("weight"))
    )


def _all_copies(df: DataFrame) -> DataFrame:
    """Explode each row into one row per index from 0 through its `copy` value.

    Numbering duplicates with a window would send a row repeated a billion times to a single task. Counting them and
    exploding the count in chunks distributed across the cluster avoids that skew.
    """
    max_index = col("copy")
    chunk_start = col("chunk")
    single_chunk = df.filter(max_index < _COPIES_PER_CHUNK).withColumn(
        "chunk", lit(0).cast("bigint")
    )
    multi_chunk = df.filter(max_index >= _COPIES_PER_CHUNK).withColumn(
        "chunk", explode(sequence(lit(0), max_index, lit(_COPIES_PER_CHUNK)))
    )
    chunks = single_chunk.union(
        multi_chunk.repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    copy_indices = sequence(
        chunk_start, least(chunk_start + (_COPIES_PER_CHUNK - 1), max_index)
    )
    return chunks.withColumn("copy", explode(copy_indices)).drop("chunk")
