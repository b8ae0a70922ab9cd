"""Token-combination prefix filtering: generate signatures such that any two similar sets share at least one.

Shingles are globally ordered, rarest first, and assigned to classes by the number of sets that contain them. A class 1
shingle is a signature by itself. Class k shingles are hash-partitioned into cells, and each k-combination within a cell
forms a signature, which is far more selective than any of its individual shingles.

A cell with n shingles of class k has a coverage of n - k + 1: another set must be missing at least that many to share
none of its signatures. The prefix is therefore extended until the total coverage of its cells exceeds the number of
shingles a matching set can be missing.
This is the partitioned k-wise scheme of Wang et al., "Local similarity search for unstructured text" (2016).
"""

import math

import numpy as np

from farelake.llm.jaccard.similarity import Similarity
from farelake.llm.texts import lengths_to_offsets, offsets_to_segment_ids

_MAX_SIGNATURES_PER_SHINGLE = 32


def prefix_signatures(
    size: int, shingles: np.ndarray, frequencies: np.ndarray, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix signatures of a set of `size` shingles, and the reach of each signature.

    `shingles` holds the shingles shared with other sets, and `frequencies` the number of sets containing each. The
    reach is the maximum size of a matching set for which that signature can be the first one shared.
    """
    classes = np.minimum(
        np.searchsorted(similarity.class_limits, frequencies) + 1,
        _max_combination_size(similarity),
    )
    order = np.lexsort((shingles, np.where(classes == 1, frequencies, 0), classes))
    shingles, classes = shingles[order], classes[order]

    # Larger sets use finer cells, but both sets of a pair need the same partitioning, so the smaller set's is used.
    scales = range(similarity.least_overlap(size).bit_length(), size.bit_length() + 1)
    results = [
        _generate_signatures(
            size, shingles, classes, _max_cells_per_class(scale, similarity), similarity
        )
        for scale in scales
    ]
    signatures, min_missing = (np.concatenate(parts) for parts in zip(*results))
    order = np.argsort(min_missing, kind="stable")
    signatures, first_indices = np.unique(signatures[order], return_index=True)
    return signatures, similarity.reach(size - min_missing[order][first_indices], size)


def _max_combination_size(similarity: Similarity) -> int:
    """Return the largest practical combination size. Low thresholds need large cells, which yield too many at high k."""
    for k in range(len(similarity.class_limits) + 1, 1, -1):
        max_cell_size = 2 * sum(range(k)) * (100 / similarity.percent) ** 2
        if max_cell_size ** (k - 1) / math.factorial(k) <= _MAX_SIGNATURES_PER_SHINGLE:
            return k
    return 1


def _max_cells_per_class(scale: int, similarity: Similarity) -> int:
    """Return the maximum cells per class that still guarantees a similar pair shares a complete combination."""
    slack_per_cell = sum(range(_max_combination_size(similarity)))
    return (similarity.least_overlap(2 ** (scale - 1)) - 1) // max(slack_per_cell, 1)


def _generate_signatures(
    size: int,
    shingles: np.ndarray,
    classes: np.ndarray,
    n_cells: int,
    similarity: Similarity,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each prefix signature and the minimum number of shingles missing from a set that shares no earlier one."""
    if not n_cells:
        classes = np.ones_like(classes)
    cells = (shingles >> np.uint64(32)) * np.uint64(n_cells) >> np.uint64(32)
    is_cell_start = np.ones(len(shingles), bool)
    is_cell_start[1:] = (classes[1:] != classes[:-1]) | (cells[1:] != cells[:-1])
    positions = np.arange(len(shingles))
    cell_starts = np.maximum.accumulate(np.where(is_cell_start, positions, 0))

    adds_coverage = positions - cell_starts >= classes - 1
    min_missing = size - len(shingles) + np.cumsum(adds_coverage) - 1
    indices = np.flatnonzero(
        adds_coverage & (min_missing <= size - similarity.least_overlap(size))
    )

    # Build combinations from their last shingle, extending with each earlier shingle in the cell until they have k.
    hash_sums = shingles[indices]
    min_missing = min_missing[indices]
    completed = []
    for combination_size in range(1, _max_combination_size(similarity) + 1):
        is_complete = classes[indices] == combination_size
        completed.append((hash_sums[is_complete], min_missing[is_complete]))
        offsets = lengths_to_offsets(
            np.where(is_complete, 0, indices - cell_starts[indices])
        )
        parent_ids = offsets_to_segment_ids(offsets)
        indices = (
            cell_starts[indices[parent_ids]]
            + np.arange(len(parent_ids))
            - offsets[parent_ids]
        )
        hash_sums = hash_sums[parent_ids] + shingles[indices]
        min_missing = min_missing[parent_ids]
    signatures, min_missing = (np.concatenate(parts) for parts in zip(*completed))
    return signatures, min_missing
