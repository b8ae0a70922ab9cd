"""Canonical length-limited Huffman coding, vectorized over arrays of ids."""

import numpy as np

from farelake.llm.texts import lengths_to_offsets

# A code of this length fits in the decoder's four-byte window at any bit offset within the first byte.
MAX_CODE_BITS = 24
CHECKPOINT_INTERVAL = 256

_LENGTH_BITS = 5


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute the optimal code length for each id, limited to `max_bits`. Unused ids get length 0.

    Uses the package-merge algorithm: each level merges the ids with packages (pairs of entries) from the level below,
    in ascending order of weight. An id's code length is the number of levels at which it is selected.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be coded in {max_bits} bits; the most allowed is {MAX_CODE_BITS}"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = counts[used_ids].astype(np.int64)

    levels, packages = [], weights[:0]
    for _ in range(max_bits):
        entries = np.concatenate((weights, packages))
        order = np.argsort(entries, kind="stable")
        levels.append(order < len(used_ids))
        packages = entries[order][: len(entries) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths. Codes are assigned in ascending order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        self._lengths = lengths.astype(np.uint8)
        self._longest = int(lengths.max(initial=1))
        # Each code fills every decoding table entry whose index has that code as a prefix.
        n_entries = 1 << (self._longest - lengths[ids].astype(np.int64))
        self._table = np.repeat(
            ((ids << _LENGTH_BITS) | lengths[ids]).astype(np.uint32), n_entries
        )
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[ids] = lengths_to_offsets(n_entries)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._longest)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode `ids` MSB-first, returning the bytes and the bit offset of every `CHECKPOINT_INTERVAL`th code."""
        lengths = self._lengths[ids]
        if not lengths.all():
            raise ValueError("An id has no code")
        offsets = lengths_to_offsets(lengths)
        starts, n_bits = offsets[:-1], int(offsets[-1])
        # Codes starting in the same 32-bit word are summed in 64 bits; the lower half carries over to the next word.
        shifted = self._left_aligned[ids] >> (starts & 31).view(np.uint64)
        sums = np.add.reduceat(
            shifted, np.flatnonzero(np.diff(starts >> 5, prepend=-1) != 0)
        )
        words = np.zeros(len(sums) + 1, np.uint32)
        words[:-1] = sums >> np.uint64(32)
        words[1:] |= sums.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (n_bits + 7) // 8],
            starts[::CHECKPOINT_INTERVAL].copy(),
        )

    def decode(
        self, encoded: bytes, checkpoints: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        """Decode the ids at positions `[start, stop)`, vectorized across the segments between checkpoints."""
        first_checkpoint = start // CHECKPOINT_INTERVAL
        bit_offsets = checkpoints[
            first_checkpoint : -(-stop // CHECKPOINT_INTERVAL)
        ].astype(np.int64)
        padded = encoded + bytes(4)
        windows = np.ndarray(len(encoded) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        entries = np.empty((CHECKPOINT_INTERVAL, len(bit_offsets)), np.uint32)
        for row in entries:
            # The last segment may be short. Decoding reads past its end, and the extra ids are trimmed below.
            window = windows.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            self._table.take(window >> (32 - self._longest), mode="clip", out=row)
            bit_offsets += row & (2**_LENGTH_BITS - 1)
        n_skipped = first_checkpoint * CHECKPOINT_INTERVAL
        return entries.T.ravel()[start - n_skipped : stop - n_skipped] >> _LENGTH_BITS
