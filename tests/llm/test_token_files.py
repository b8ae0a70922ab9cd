"""Tests for Huffman codes (checked against brute force) and token file round trips."""

import zlib
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from farelake.llm import queries, recipe
from farelake.llm.huffman import HuffmanCode, code_lengths
from farelake.llm.token_files import read_token_files, write_token_files
from tests.llm.support import EDGE_CASE_TEXTS, run_duckdb, generate_text, table
from tests.support import settings as spark_settings
from tests.support import values


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = code_lengths(np.array(counts), max_bits).tolist()

    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    decodable = [
        candidate
        for candidate in candidates
        if sum(2.0**-length for length in candidate) <= 1
    ]
    assert tuple(lengths) in decodable
    assert np.dot(lengths, counts) == np.dot(decodable, counts).min()


def test_codes_are_canonical():
    bits, _ = HuffmanCode(np.array([3, 0, 1, 3, 2])).encode(np.array([2, 4, 0, 3]))

    assert f"{int.from_bytes(bits):016b}" == "0" + "10" + "110" + "111" + "0" * 7


@pytest.mark.parametrize("n_ids", [0, 1, 255, 256, 257, 5000])
@pytest.mark.parametrize("max_bits", [6, 24])
def test_decodes_any_range_from_checkpoint(n_ids, max_bits):
    lengths = code_lengths(2 ** np.arange(40), max_bits)
    code = HuffmanCode(lengths)
    ids = np.random.default_rng(0).integers(0, 40, n_ids)

    bits, checkpoints = code.encode(ids)

    assert lengths.max() == max_bits
    for start, stop in ((0, n_ids), (n_ids // 3, n_ids // 2), (n_ids // 2, n_ids)):
        assert (
            code.decode(bits, checkpoints, start, stop).tolist()
            == ids[start:stop].tolist()
        )


def test_rejects_unencodable_ids():
    with pytest.raises(ValueError, match="cannot be coded"):
        code_lengths(np.ones(9, int), 3)
    with pytest.raises(ValueError, match="no code"):
        HuffmanCode(np.array([1, 0, 1])).encode(np.array([1]))


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_order_across_shards_and_blocks(
    spark, tmp_path, end_id
):
    rows = [
        (-5, generate_text(1, 3000)),
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, generate_text(2))] * 30,
        (None, "last"),
    ]
    docs = table(
        spark,
        [(*row, 0, 0) for row in rows[::-1]],
        "doc_id long, text string, ids int, row int",
    )
    tokenizer = Tokenizer.from_file(recipe.get_tokenizer_path())

    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            docs, str(tmp_path), recipe.get_tokenizer_path(), end_id, block_tokens=1000
        )
    actual = values(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "n_tokens", "ids"
    )

    ids = [
        np.array([*tokenizer.encode(text or "").ids, end_id], "<u4") for _, text in rows
    ]
    starts = accumulate(map(len, ids), initial=0)
    assert actual == [
        (start, row[0], len(token_ids), token_ids.tobytes())
        for start, row, token_ids in zip(starts, rows, ids)
    ]
    blocks_with_duplicates = spark.read.parquet(str(tmp_path / "blocks")).filter(
        "array_contains(doc_ids, 50)"
    )
    assert len(set(values(blocks_with_duplicates, "shard"))) > 1


def test_empty_corpus_is_written_and_cannot_be_overwritten(spark, tmp_path):
    write_token_files(table(spark, []), str(tmp_path), recipe.get_tokenizer_path(), 2)

    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            table(spark, [(1, "one")]), str(tmp_path), recipe.get_tokenizer_path(), 2
        )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_query_checksums_match_reference_tokenizer(spark, sample_dir):
    doc_ids, texts = zip(
        *run_duckdb(
            sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
        ).fetchall()
    )
    ids = [
        np.array([*encoding.ids, 2], "<u4")
        for encoding in Tokenizer.from_file(recipe.get_tokenizer_path()).encode_batch(
            texts
        )
    ]

    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert values(queries.token_files(spark, sample_dir)) == list(expected)
