"""Bucket sequences by length into training batches, choosing bucket boundaries that minimise padding."""

from bisect import bisect_left
from collections.abc import Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from farelake.llm.numbering import with_position
from farelake.session import create_local_df
from farelake.sources.scratch import staging


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to `n_buckets` padded lengths that minimise total padding for a histogram of sequence lengths.

    Uses dynamic programming: the cost of covering the `end` shortest lengths with `k` buckets is the minimum, over all
    starts of the last bucket, of its cost plus that of `k - 1` buckets for the rest. Ties go to the earliest start.
    """
    lengths = sorted(histogram)
    n_buckets = min(n_buckets, len(lengths))
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    cost = np.full((n_buckets + 1, len(lengths) + 1), 2**62)
    cost[0, 0] = 0
    starts = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        candidate_costs = (
            cost[:-1, :end]
            + (cumulative_counts[end] - cumulative_counts[:end]) * length
        )
        starts[1:, end], cost[1:, end] = candidate_costs.argmin(
            axis=1
        ), candidate_costs.min(axis=1)

    boundaries, end = [], len(lengths)
    for k in range(n_buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = starts[k, end]
    return boundaries[::-1]


def pack_into_batches(
    docs: DataFrame,
    length: str = "n_tokens",
    doc_id: str = "doc_id",
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sequence: `doc_id`, `token_start`, `n_tokens`, `padded_length`, `batch_id` and `slot`.

    Documents longer than `max_length` are split into several sequences, so no tokens are lost. Buckets are chosen from
    the sequence length histogram, which has at most `max_length` entries. Each bucket gets the fewest batches whose
    padded size fits `token_budget`, and its sequences are assigned round-robin in an order determined by `seed`.

    Documents with a null, zero or negative length are dropped. Null ids are preserved. Duplicate rows are each packed,
    into different batches if their bucket has enough. Other columns are ignored. Empty input returns an empty
    result.
    """
    if not (1 <= max_length <= token_budget and n_buckets >= 1):
        raise ValueError(
            "Packing needs a bucket, and a token budget that holds the longest sequence"
        )
    spark = docs.sparkSession
    sequences = (
        docs.select(
            col(doc_id).alias("doc_id"), col(length).cast("long").alias("length")
        )
        .filter("length > 0")
        .withColumn(
            "token_start", explode(sequence(lit(0), col("length") - 1, lit(max_length)))
        )
        .select(
            "doc_id",
            "token_start",
            least(col("length") - col("token_start"), lit(max_length)).alias(
                "n_tokens"
            ),
            monotonically_increasing_id().alias("row"),
        )
    )
    with staging(spark) as stage:
        sequences = stage(sequences)
        histogram = dict(sequences.groupBy("n_tokens").count().collect())
        layout = _batch_layout(
            histogram, optimal_boundaries(histogram, n_buckets), token_budget
        )
        schema = StructType.fromDDL(
            "n_tokens long, padded_length long, first long, first_batch long, n_batches long"
        )
        bucketed = sequences.join(
            broadcast(create_local_df(spark, layout, schema)), "n_tokens"
        )
        hashed = bucketed.withColumn(
            "lot", xxhash64(lit(seed), "doc_id", "token_start", "n_tokens")
        )
        # `row` only breaks ties between otherwise identical sequences, so that they can span several partitions.
        order_by = ["padded_length", "lot", "doc_id", "token_start", "n_tokens", "row"]
        numbered = with_position(hashed, order_by, "position")
    return numbered.selectExpr(
        "doc_id",
        "token_start",
        "n_tokens",
        "padded_length",
        "first_batch + (position - first) % n_batches AS batch_id",
        "int((position - first) div n_batches) AS slot",
    )


def _batch_layout(
    histogram: Mapping[int, int], boundaries: list[int], token_budget: int
) -> list[tuple]:
    """Return each length with its bucket's padded length, first position, first batch id and batch count."""
    bucket_by_length = {length: bisect_left(boundaries, length) for length in histogram}
    sizes = [0] * len(boundaries)
    for length, count in histogram.items():
        sizes[bucket_by_length[length]] += count
    n_batches = [
        -(-size // (token_budget // padded_length))
        for size, padded_length in zip(sizes, boundaries)
    ]
    buckets = list(
        zip(
            boundaries,
            accumulate(sizes, initial=0),
            accumulate(n_batches, initial=0),
            n_batches,
        )
    )
    return [(length, *buckets[bucket]) for length, bucket in bucket_by_length.items()]
