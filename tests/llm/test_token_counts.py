"""Tests that splitting texts and caching chunks give the same output as the tokenizer library."""

import json
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelake.llm import queries, recipe, tokenizing
from farelake.llm.token_counts import count_tokens
from farelake.llm.tokenizing import Encoder, tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, batch, run_duckdb, generate_text, table
from tests.support import get_executed_plan, values

CHARACTERS = " \n\t\r\v\f.,'sA1éΣİ\u00a0\u0085\u2003\u3000\u0301\u0338<\x1f\x7f"
FRAGMENTS = [*CHARACTERS, "  ", " the", "<|endoftext|>", "\u1100", "\u1161"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
    max_size=5,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    definition = Path(tokenizer_file(request.param)).read_text(encoding="utf-8")
    return Encoder(definition), Tokenizer.from_str(definition)


def assert_same_ids(
    encoder: Encoder, tokenizer: Tokenizer, texts: list[str | None]
) -> None:
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ids, offsets = encoder.encode(batch(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert encoder.count(batch(texts)).tolist() == list(map(len, expected))


@settings(deadline=None, database=None, max_examples=400)
@given(texts=TEXTS)
@example(
    texts=[*EDGE_CASE_TEXTS, generate_text(1, 5000), generate_text(2, language="east")]
)
def test_splitting_texts_preserves_token_ids(encoders, texts):
    assert encoders[0].may_cut
    assert_same_ids(*encoders, texts)


def test_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 100)

    assert_same_ids(*encoders, [generate_text(1), generate_text(2)])


def test_disables_splitting_for_incompatible_tokenizer():
    definition = json.loads(
        Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    definition = json.dumps(
        definition | {"normalizer": {"type": "Prepend", "prepend": "_"}}
    )
    encoder = Encoder(definition)

    assert not encoder.may_cut
    assert_same_ids(encoder, Tokenizer.from_str(definition), EDGE_CASE_TEXTS)


def test_ignores_truncation_and_padding_in_tokenizer_config():
    tokenizer = Tokenizer.from_file(recipe.get_tokenizer_path())
    truncating_tokenizer = Tokenizer.from_file(recipe.get_tokenizer_path())
    truncating_tokenizer.enable_truncation(3)
    truncating_tokenizer.enable_padding(length=8)

    assert_same_ids(
        Encoder(truncating_tokenizer.to_str()), tokenizer, ["one", generate_text(1)]
    )


def test_counts_tokens_for_edge_case_and_duplicate_rows_without_shuffle(spark):
    texts = [*EDGE_CASE_TEXTS, "one", generate_text(1, 50_000)]
    tokenizer = Tokenizer.from_file(recipe.get_tokenizer_path())
    docs = table(
        spark,
        [(None, text, "clash") for text in texts],
        "doc_id long, text string, n_tokens string",
    )

    counts_df = count_tokens(docs, recipe.get_tokenizer_path(), batch_bytes=1000)

    expected = [
        (len(text.encode()), len(tokenizer.encode(text)))
        for text in (text or "" for text in texts)
    ]
    assert values(counts_df, "n_bytes", "n_tokens") == sorted(expected)
    assert "Exchange" not in get_executed_plan(counts_df)
    assert count_tokens(docs.limit(0), recipe.get_tokenizer_path()).isEmpty()


def test_query_counts_match_reference_tokenizer(spark, sample_dir):
    ids, texts = zip(
        *run_duckdb(
            sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
        ).fetchall()
    )
    counts = map(
        len,
        Tokenizer.from_file(recipe.get_tokenizer_path()).encode_batch(
            texts, add_special_tokens=False
        ),
    )

    expected = [
        (doc_id, len(text.encode()), count, count > 2048)
        for doc_id, text, count in zip(ids, texts, counts)
    ]
    assert values(queries.token_counts(spark, sample_dir)) == expected
