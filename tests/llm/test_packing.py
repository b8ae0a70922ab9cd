"""Tests for length bucket boundaries (checked against brute force) and batch packing within buckets."""

import math
import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import queries
from farelake.llm.packing import optimal_boundaries, pack_into_batches
from tests.llm.support import table
from tests.support import settings as spark_settings
from tests.support import values

DOC_LENGTH_SCHEMA = "doc_id long, n_tokens long"


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 4),
)
def test_boundaries_minimize_padding(histogram, n_buckets):
    def count_padded_tokens(boundaries) -> int:
        return sum(
            count * min(end for end in boundaries if end >= length)
            for length, count in histogram.items()
        )

    *shorter_lengths, max_length = sorted(histogram)
    candidates = [
        (*inner, max_length)
        for n_inner in range(n_buckets)
        for inner in combinations(shorter_lengths, n_inner)
    ]

    actual = optimal_boundaries(histogram, n_buckets)

    assert tuple(actual) in candidates
    assert count_padded_tokens(actual) == min(map(count_padded_tokens, candidates))


def test_packs_every_token_once_into_fewest_batches_within_budget(spark):
    rng = random.Random(0)
    rows = [(n, rng.randint(1, 150)) for n in range(600)] + [(7, 33)] * 300

    def pack(input_rows: list[tuple]):
        return pack_into_batches(
            table(spark, input_rows, DOC_LENGTH_SCHEMA),
            max_length=64,
            n_buckets=4,
            token_budget=500,
        )

    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        packed_df = pack(rows)

    expected_chunks = [
        (n, start, min(64, length - start))
        for n, length in rows
        for start in range(0, length, 64)
    ]
    assert values(packed_df, "doc_id", "token_start", "n_tokens") == sorted(
        expected_chunks
    )
    assert values(packed_df) == values(pack(rows[::-1]))
    packed_pdf = packed_df.toPandas()
    assert packed_pdf.padded_length.nunique() == 4
    assert (packed_pdf.n_tokens <= packed_pdf.padded_length).all()
    assert set(packed_pdf.batch_id) == set(range(packed_pdf.batch_id.nunique()))
    for _, batch in packed_pdf.groupby("batch_id"):
        assert batch.padded_length.nunique() == 1 and batch.padded_length.sum() <= 500
        assert sorted(batch.slot) == list(range(len(batch)))
    for padded_length, bucket in packed_pdf.groupby("padded_length"):
        assert bucket.batch_id.nunique() == math.ceil(
            len(bucket) / (500 // padded_length)
        )


def test_skips_documents_without_tokens(spark):
    rows = [(1, None), (2, 0), (3, -1), (None, 5)]
    docs = table(
        spark,
        [(*row, 0, 0) for row in rows],
        f"{DOC_LENGTH_SCHEMA}, slot int, length int",
    )

    assert values(pack_into_batches(docs)) == [(None, 0, 5, 5, 0, 0)]
    assert pack_into_batches(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="token budget"):
        pack_into_batches(docs, token_budget=100)


def test_query_packs_all_tokens_including_eos_with_low_padding(spark, sample_dir):
    packed_pdf = queries.packed_batches(spark, sample_dir).toPandas()

    assert packed_pdf.n_tokens.sum() == sum(
        n + 1 for n in values(queries.token_counts(spark, sample_dir), "n_tokens")
    )
    assert packed_pdf.n_tokens.sum() > 0.92 * packed_pdf.padded_length.sum()
