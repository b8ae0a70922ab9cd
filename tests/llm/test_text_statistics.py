"""Tests for vectorized word splitting and text statistics against a pure Python reference."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from farelake.llm.text_statistics import text_statistics
from farelake.llm.texts import Texts, pack_binary, unpack_binary
from farelake.llm.words import Words, with_word_counts
from tests.llm.support import EDGE_CASE_TEXTS, batch, table
from tests.support import values

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = st.lists(
    st.lists(
        st.sampled_from(["a ", "b ", "é", "\n", "\t", "#", "abcdefgh"]), max_size=40
    ).map("".join)
)


def reference_statistics(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None)
@given(TEXTS)
@example(EDGE_CASE_TEXTS)
@example(["a b c d e", "a b c d e", "a b", "c d e"])
def test_statistics_match_reference_regardless_of_other_texts_in_batch(texts):
    actual = text_statistics(Words(batch(texts)))

    assert list(zip(*actual.values())) == [
        reference_statistics(text or "") for text in texts
    ]


def test_word_hashes_match_iff_words_are_equal():
    words = [
        "a" * length + suffix
        for length in range(45)
        for suffix in ("b", "c", "\x00", "\x00\x00")
    ]

    hashes = Words(batch([" ".join(words), "\n".join(words)])).hashes.reshape(2, -1)

    assert (hashes[0] == hashes[1]).all()
    assert len(set(hashes[0])) == len(words)


def test_batches_are_balanced_by_bytes_and_keep_every_text():
    texts = Texts.of(
        pa.array(["skipped", "aaaa", "", "bbbb", "c" * 30, "dd", "ee"]).slice(1)
    )

    assert [list(text_batch) for text_batch in texts.batches(8)] == [
        [b"aaaa", b"", b"bbbb"],
        [b"c" * 30],
        [b"dd", b"ee"],
    ]


def test_pack_binary_round_trips():
    unpacked, offsets = unpack_binary(
        pack_binary(np.arange(5, dtype=np.uint16), np.array([0, 2, 2, 5])), np.uint16
    )

    assert (unpacked.tolist(), offsets.tolist()) == ([0, 1, 2, 3, 4], [0, 2, 2, 5])


def test_word_counts_overwrite_existing_column(spark):
    docs = table(
        spark, [(text, -1) for text in EDGE_CASE_TEXTS], "text string, n_words long"
    )

    assert values(with_word_counts(docs), "n_words") == sorted(
        len(WORD.findall(text or "")) for text in EDGE_CASE_TEXTS
    )
