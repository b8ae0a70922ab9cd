"""Verify candidates by computing exact overlaps between the shingle sets grouped into a tile by their signatures."""

import numpy as np
import pyarrow as pa

from farelake.llm.jaccard.similarity import Similarity
from farelake.llm.texts import offsets_to_segment_ids, unpack_binary

_COLUMNS_PER_CHUNK = 4096


def tile_links(tile: pa.Table, similarity: Similarity, spanning_only: bool) -> pa.Table:
    """Return the matching pairs between the two sides of a tile, or within the left side if there is no right side.

    With `spanning_only`, return one edge from each node to the smallest node in its connected component instead.
    """
    # Sort so that a task retried after executor loss picks the same edges regardless of input row order.
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    edges = _linked_rows(tile, similarity)
    src, dst = _spanning_edges(len(nodes), *edges) if spanning_only else edges
    return pa.table({"node": nodes[src], "other": nodes[dst]})


def tile_link_counts(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """For each set with a match in the tile, sum `n_rows` over the sets that it matches."""
    src, dst = _linked_rows(tile, similarity)
    n_rows = tile["n_rows"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, src, n_rows[dst])
    np.add.at(n_links, dst, n_rows[src])
    return pa.table({"node": tile["node"], "n_links": n_links}).filter(n_links > 0)


def _linked_rows(
    tile: pa.Table, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    sizes = tile["size"].to_numpy()
    is_left = tile["is_left"].to_numpy()
    left = np.flatnonzero(is_left)
    right = left if is_left.all() else np.flatnonzero(~is_left)
    overlaps = _intersection_sizes(
        *unpack_binary(tile["shingles"], np.uint64), left, right
    )
    is_match = similarity.links(overlaps, sizes[left, None], sizes[None, right])
    rows, columns = np.nonzero(np.triu(is_match, 1) if right is left else is_match)
    return left[rows], right[columns]


def _intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between distinct sets by multiplying chunks of the set-by-shingle incidence matrix."""
    _, columns, doc_freqs = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = doc_freqs[columns] > 1
    rows = offsets_to_segment_ids(offsets)[is_shared]
    columns = (np.cumsum(doc_freqs > 1) - 1)[columns[is_shared]]
    n_columns = columns.max(initial=-1) + 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns, _COLUMNS_PER_CHUNK):
        in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_CHUNK)
        matrix = np.zeros(
            (len(offsets) - 1, min(_COLUMNS_PER_CHUNK, n_columns - start)), np.float32
        )
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (matrix[left] @ matrix[right].T).astype(np.int64)
    return overlaps


def _spanning_edges(
    n_sets: int, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    roots = np.arange(n_sets)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
        roots = roots[roots]
    members = np.flatnonzero(roots != np.arange(n_sets))
    return members, roots[members]
