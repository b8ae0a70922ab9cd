"""Vectorized word tokenization and hashing. Words are delimited by ASCII whitespace."""

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from farelake.llm.texts import (
    Texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    with_text_metrics,
)

# The increment and the two multipliers of the SplitMix64 generator.
HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class Words:
    """Tokenized `texts`. The words of text `i` have indices from `offsets[i]` to `offsets[i + 1]` (exclusive)."""

    def __init__(self, texts: Texts):
        self.texts = texts
        in_word = ~is_space(texts.data)
        self.starts = np.flatnonzero(_word_start_mask(texts, in_word))
        self.lengths = np.flatnonzero(_word_end_mask(texts, in_word)) + 1 - self.starts
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)
        self.hashes = _hash_spans(texts.data, self.starts, self.lengths)

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash and first word index of every n-gram within a text, and the per-text n-gram offsets."""
        offsets = lengths_to_offsets(np.maximum(self.counts - ngram_size + 1, 0))
        ngram_starts = (
            np.arange(offsets[-1])
            + (self.offsets - offsets)[offsets_to_segment_ids(offsets)]
        )
        n_windows = max(len(self.hashes) - ngram_size + 1, 0)
        window_hashes = np.zeros(n_windows, np.uint64)
        for position in range(ngram_size):
            window_hashes *= HASH_INCREMENT
            window_hashes += self.hashes[position : position + n_windows]
        return mix64(window_hashes[ngram_starts]), ngram_starts, offsets


def with_word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add an `n_words` column, which is 0 for null text."""

    def count_words(batches: Iterable[Texts]) -> Iterator[dict]:
        for texts in batches:
            yield {
                "n_words": segment_sums(
                    _word_start_mask(texts, ~is_space(texts.data)), texts.offsets
                )
            }

    return with_text_metrics(docs, text_col, count_words, "n_words long")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def sliding_window_ints(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the `dtype` integer starting at each byte offset of `data`, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(np.dtype(dtype).itemsize, np.uint8)))
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def _word_start_mask(texts: Texts, in_word: np.ndarray) -> np.ndarray:
    after_boundary = np.concatenate(([True], ~in_word))
    after_boundary[texts.offsets] = True
    return in_word & after_boundary[:-1]


def _word_end_mask(texts: Texts, in_word: np.ndarray) -> np.ndarray:
    is_boundary = np.concatenate((~in_word, [True]))
    is_boundary[texts.offsets] = True
    return in_word & is_boundary[1:]


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash words in vectorized 8-byte chunks, falling back to per-word xxHash for the few long ones."""
    chunks = sliding_window_ints(data, "<u8")
    hashes = mix64(
        (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * HASH_INCREMENT
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunk = (
            chunks[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining_bytes > 8]
    for word_idx in pending:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
        )
    return hashes
