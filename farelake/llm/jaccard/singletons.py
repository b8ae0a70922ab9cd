"""Count each document's singletons: shingles that occur in no other document.

Singletons are the rarest shingles, so they sort first in a prefix and never match. Most documents have enough of them
to fill their whole prefix. This is the only step that shuffles every shingle in the corpus, as a four-byte fingerprint.
Fingerprint collisions are treated as shared shingles, which can keep extra candidates but never drops a match.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelake.llm.jaccard.shingles import shingle_sets
from farelake.llm.texts import Texts, chunk_ranges, pack_binary, unpack_binary

_BATCH_BYTES = 4 * 2**20
_MIN_BUCKETS = 64

_BUCKET_PAYLOAD_SCHEMA = (
    "bucket long, owners binary, counts binary, marks binary, shared_marks binary"
)


class _ShingleBuffer(NamedTuple):
    """Shingles seen only once so far, their owner ids, and the shingles already known to be shared."""

    lone: np.ndarray
    owners: np.ndarray
    shared: np.ndarray


def count_singletons(
    docs: DataFrame,
    width: int,
    n_shingles: int,
    bucket_shingles: int = 2_500_000,
    fan_out: int = 2048,
) -> DataFrame:
    """Return partial `n_singletons` counts per `owner` for the caller to sum. `docs` has `owner` and binary `text`.

    The corpus's `n_shingles` shingles are hash-partitioned into buckets of about `bucket_shingles`, with one row per
    batch and bucket. With more than `fan_out` buckets, per-row overhead would dominate, so shingles are first shuffled
    into `fan_out` coarser buckets.
    """
    n_buckets = max(_MIN_BUCKETS, math.ceil(n_shingles / bucket_shingles))
    final_stage = (n_buckets, np.uint32)
    first_stage = final_stage if n_buckets <= fan_out else (fan_out, np.uint64)

    def bucket_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = Texts.of(batch["text"])
            owners = batch["owner"].to_numpy()
            for start, end in chunk_ranges(texts.offsets, _BATCH_BYTES):
                buffer = _build_shingle_buffer(
                    Texts(texts.data, texts.offsets[start : end + 1]),
                    owners[start:end],
                    width,
                )
                yield _build_bucket_payloads(buffer, *first_stage)

    def rebucket_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_ranges(
                Texts.of(batch["marks"]).offsets, _BATCH_BYTES
            ):
                chunk = batch[start:end]
                singletons, shared = (
                    unpack_binary(chunk[name], np.uint64)[0]
                    for name in ("marks", "shared_marks")
                )
                owners = np.repeat(
                    unpack_binary(chunk["owners"], np.int64)[0],
                    unpack_binary(chunk["counts"], np.uint32)[0],
                )
                yield _build_bucket_payloads(
                    _ShingleBuffer(singletons, owners, shared), *final_stage
                )

    payloads = docs.mapInArrow(bucket_batches, _BUCKET_PAYLOAD_SCHEMA)
    if first_stage != final_stage:
        payloads = (
            payloads.hint("rebalance", "bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(rebucket_batches, _BUCKET_PAYLOAD_SCHEMA)
        )
    return payloads.groupBy("bucket").applyInArrow(
        _count_in_bucket, "owner long, n_singletons long"
    )


def _build_shingle_buffer(
    texts: Texts, owners: np.ndarray, width: int
) -> _ShingleBuffer:
    sets = [shingle_sets(batch, width) for batch in texts.batches()]
    shingles = np.concatenate([hashes for hashes, _ in sets])
    owners = np.repeat(
        owners, np.concatenate([np.diff(offsets) for _, offsets in sets])
    )
    is_shared = _duplicate_mask(shingles.copy())
    return _ShingleBuffer(shingles[~is_shared], owners[~is_shared], shingles[is_shared])


def _build_bucket_payloads(
    buffer: _ShingleBuffer, n_buckets: int, fingerprint_dtype: type
) -> pa.RecordBatch:
    """Build one row per bucket. Shared shingles are deduplicated and sent without owners to avoid skew."""
    shared = np.unique(buffer.shared)
    buckets = _assign_buckets(buffer.lone, n_buckets)
    shared_buckets = _assign_buckets(shared, n_buckets)
    sort_order = np.argsort(buckets, kind="stable")
    singletons = buffer.lone[sort_order]
    owners = buffer.owners[sort_order]
    buckets = buckets[sort_order]

    is_run_start = np.ones(len(singletons), bool)
    is_run_start[1:] = (buckets[1:] != buckets[:-1]) | (owners[1:] != owners[:-1])
    run_starts = np.flatnonzero(is_run_start)
    nonempty_buckets = np.union1d(buckets[run_starts], shared_buckets)

    def pack_by_bucket(values: np.ndarray, bucket_ids: np.ndarray) -> pa.Array:
        return pack_binary(
            values,
            np.append(np.searchsorted(bucket_ids, nonempty_buckets), len(values)),
        )

    return pa.record_batch(
        {
            "bucket": nonempty_buckets.astype(np.int64),
            "owners": pack_by_bucket(owners[run_starts], buckets[run_starts]),
            "counts": pack_by_bucket(
                np.diff(run_starts, append=len(singletons)).astype(np.uint32),
                buckets[run_starts],
            ),
            "marks": pack_by_bucket(singletons.astype(fingerprint_dtype), buckets),
            "shared_marks": pack_by_bucket(
                shared.astype(fingerprint_dtype), shared_buckets
            ),
        }
    )


def _count_in_bucket(parcels: pa.Table) -> pa.Table:
    counts, fingerprints, shared = (
        unpack_binary(parcels[name], np.uint32)[0]
        for name in ("counts", "marks", "shared_marks")
    )
    keys = np.concatenate((fingerprints, shared), dtype=np.uint64)
    keys <<= np.uint64(32)
    is_shared = _duplicate_mask(keys)[: len(fingerprints)]
    n_shared = np.diff(
        np.searchsorted(np.flatnonzero(is_shared), np.cumsum(counts, dtype=np.int64)),
        prepend=0,
    )
    return pa.table(
        {
            "owner": unpack_binary(parcels["owners"], np.int64)[0],
            "n_singletons": counts - n_shared,
        }
    )


def _assign_buckets(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition shingles on the high 32 bits of their hash. The low 32 bits serve as the fingerprint."""
    return ((shingles >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(
        np.min_scalar_type(n_buckets)
    )


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    """Flag keys with duplicate high bits. Overwrites the low bits with each key's index and sorts `keys` in place."""
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    keys &= ~index_mask
    keys |= np.arange(len(keys), dtype=np.uint32)
    keys.sort()
    matches = np.flatnonzero((keys[1:] ^ keys[:-1]) <= index_mask)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[keys[matches] & index_mask] = is_duplicate[
        keys[matches + 1] & index_mask
    ] = True
    return is_duplicate
