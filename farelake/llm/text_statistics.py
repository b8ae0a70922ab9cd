"""Basic text statistics, reported by the quality rules and used as inputs to the quality classifier."""

import numpy as np

from farelake.llm.texts import Texts, offsets_to_segment_ids, segment_sums
from farelake.llm.words import HASH_INCREMENT, Words

SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


def text_statistics(words: Words) -> dict[str, np.ndarray]:
    """Compute the `SCHEMA` columns for each text.

    `word_chars` counts the code points in words. `n_dup_lines` counts non-blank lines that duplicate an earlier line.
    `n_repeat_words` counts the words in five-word windows that occur more than once, including the first occurrence.
    """
    texts = words.texts
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(words.lengths, words.offsets)
        - count_bytes(texts, _UTF8_CONTINUATIONS),
        "n_symbols": count_bytes(texts, SYMBOLS),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text) for text in texts], np.int64
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def count_bytes(texts: Texts, byte_values: bytes) -> np.ndarray:
    """Count the bytes in each text that match any of `byte_values`."""
    mask = texts.data.tobytes().translate(
        bytes(byte in byte_values for byte in range(256))
    )
    return _segment_counts(np.frombuffer(mask, bool), texts.offsets)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, window_starts, offsets = words.windows(REPEAT_WINDOW)
    # Salt each hash with its text index so that identical windows in different texts do not match.
    keys = hashes + offsets_to_segment_ids(offsets).view(np.uint64) * HASH_INCREMENT
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = window_starts[
        order[np.concatenate((duplicate_indices, duplicate_indices + 1))]
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for position in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + position] = True
    return _segment_counts(is_repeated, words.offsets)


def _segment_counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
