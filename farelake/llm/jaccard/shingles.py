"""Compute each text's set of word shingles as 64-bit hashes."""

from itertools import pairwise

import numpy as np
import xxhash

from farelake.llm.texts import Texts, lengths_to_offsets
from farelake.llm.words import Words


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles in one flat array, along with per-text offsets.

    ASCII letters are lowercased. A text with fewer than `width` words produces a single shingle of all its words, and
    a text with no words produces none.
    """
    words = Words(
        Texts(np.frombuffer(texts.data.tobytes().lower(), np.uint8), texts.offsets)
    )
    shingles, _, offsets = words.windows(width)

    is_short = (words.counts > 0) & (words.counts < width)
    if is_short.any():
        spans = zip(words.offsets[:-1][is_short], words.offsets[1:][is_short])
        hashes = np.array(
            [xxhash.xxh3_64_intdigest(words.hashes[start:end]) for start, end in spans],
            np.uint64,
        )
        shingles = np.insert(shingles, offsets[:-1][is_short], hashes)
        offsets = offsets + lengths_to_offsets(is_short)

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_duplicate = np.zeros(len(shingles) + 1, bool)
    is_duplicate[1:-1] = shingles[1:] == shingles[:-1]
    is_duplicate[offsets] = False
    return shingles[~is_duplicate[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_duplicate), offsets
    )
