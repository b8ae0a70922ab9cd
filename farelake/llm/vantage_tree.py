"""Vantage-point tree (VP-tree) for batched maximum inner product search over one shard of vectors.

The inner product is not a metric. Adding one coordinate places all vectors of a shard on a sphere, where the nearest
neighbor of a normalized query is the vector with the largest inner product. The tree indexes those distances.
"""

from dataclasses import dataclass

import numpy as np

# Floating-point tolerances, relative to the maximum possible score and the sphere's radius respectively.
_SCORE_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = 1e-5
_VALUES_AT_ONCE = 2**20
_CALIBRATION_QUERIES = 64


@dataclass(frozen=True)
class VantageTree:
    """Array-backed VP-tree. Node 0 covers all rows; children `2n + 1` and `2n + 2` each cover half of node `n`.

    The first half lies within `radii[n]` of the row `vantages[n]`, and the second at least that far away. Nodes whose
    index is past the end of those two arrays are leaves.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int
    ) -> "VantageTree":
        """Split at the median distance until every leaf has at most `leaf_size` rows. Input order does not matter."""
        sq_norms = (vectors**2).sum(axis=1)
        points = np.column_stack(
            (vectors, np.sqrt(sq_norms.max() - sq_norms))
        ) / np.sqrt(sq_norms.max())
        n_splits = 2 ** ((len(ids) - 1) // leaf_size).bit_length() - 1
        order = np.argsort(ids)
        vantages = np.zeros(n_splits, np.int64)
        radii = np.zeros(n_splits)
        spans = [(0, len(ids))]
        for node in range(n_splits):
            start, end = spans[node]
            middle = (start + end) // 2
            rows = order[start:end]
            # The last row is the farthest from the parent's vantage point, and peripheral points give the best splits.
            vantages[node] = rows[-1]
            distances = np.linalg.norm(points[rows] - points[rows[-1]], axis=1)
            by_distance = np.argsort(distances, kind="stable")
            order[start:end], radii[node] = (
                rows[by_distance],
                distances[by_distance[middle - start]],
            )
            spans += [(start, middle), (middle, end)]
        return cls(ids[order], vectors[order], np.argsort(order)[vantages], radii)


class KnnSearch:
    """Find the top `k` rows of a tree for each query, excluding the row with the query's own id.

    By the triangle inequality, the far side of a split is at least as far from a query as its boundary. That side is
    pruned unless it could beat the query's current `k`th best by `factor`, in distance or in score. Factor 1 is exact.
    Distance alone would prune too much when norms vary widely, since all rows are then roughly equidistant.
    """

    def __init__(
        self,
        tree: VantageTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        factor: float,
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._factor = factor
        self._top_scores = (
            np.linalg.norm(queries, axis=1) * np.linalg.norm(tree.vectors, axis=1).max()
        )
        self._best = np.full((len(queries), k), -np.inf)
        self._homes = np.zeros(len(queries), np.int64)
        self._candidates = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        self._n_candidates = 0
        self.n_compared = 0
        # The first pass scans only the leaf that each query falls into, so the second starts with tight bounds.
        for first_pass in (True, False):
            self._visit(0, 0, len(tree.ids), np.arange(len(queries)), first_pass)

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, neighbor ids and inner products. Ties are broken by the smaller id."""
        queries, rows, scores = self._settle()
        return self._query_ids[queries], self._tree.ids[rows], scores

    def _visit(
        self, node: int, start: int, end: int, queries: np.ndarray, first_pass: bool
    ) -> None:
        tree = self._tree
        if not len(queries):
            return
        if node >= len(tree.radii):
            if first_pass:
                self._homes[queries] = node
            return self._scan(
                start,
                end,
                queries if first_pass else queries[self._homes[queries] != node],
            )
        margin = (
            self._distances(
                self._queries[queries] @ tree.vectors[tree.vantages[node]], queries
            )
            - tree.radii[node]
        )
        middle = (start + end) // 2
        inner_mask = margin < 0 if first_pass else self._may_improve(queries, margin)
        self._visit(2 * node + 1, start, middle, queries[inner_mask], first_pass)
        outer_mask = margin >= 0 if first_pass else self._may_improve(queries, -margin)
        self._visit(2 * node + 2, middle, end, queries[outer_mask], first_pass)

    def _may_improve(self, queries: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        bounds = np.maximum(bounds - _DISTANCE_TOLERANCE, 0)
        kth_scores = self._best[queries, 0]
        max_scores = (1 - bounds**2 / 2) * self._top_scores[queries]
        is_nearer = self._factor * bounds <= self._distances(kth_scores, queries)
        return is_nearer | (
            max_scores
            >= np.maximum(kth_scores * self._factor, kth_scores / self._factor)
        )

    def _distances(self, scores: np.ndarray, queries: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * scores / self._top_scores[queries], 0))

    def _scan(self, start: int, end: int, queries: np.ndarray) -> None:
        """Score a leaf, update each query's top `k` scores (minimum at index 0), and record the candidate rows."""
        scores = self._queries[queries] @ self._tree.vectors[start:end].T
        self.n_compared += scores.size
        not_self = self._query_ids[queries, None] != self._tree.ids[start:end]
        merged = np.hstack((self._best[queries], np.where(not_self, scores, -np.inf)))
        merged.partition(end - start, axis=1)
        self._best[queries] = merged[:, end - start :]
        thresholds = (
            self._best[queries, 0] - _SCORE_TOLERANCE * self._top_scores[queries]
        )
        query_idx, rows = np.nonzero(not_self & (scores >= thresholds[:, None]))
        self._candidates.append((queries[query_idx], rows + start))
        self._n_candidates += len(rows)
        if self._n_candidates > max(_VALUES_AT_ONCE, 2 * self._best.size):
            self._settle()

    def _settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep the top `k` candidates per query. Each pair is rescored so that equal vectors get equal scores."""
        queries, rows = (np.concatenate(parts) for parts in zip(*self._candidates))
        scores = np.empty(len(rows))
        batch_size = max(1, _VALUES_AT_ONCE // self._queries.shape[1])
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(rows), batch_size)
        ):
            scores[batch] = (
                self._queries[queries[batch]] * self._tree.vectors[rows[batch]]
            ).cumsum(axis=1)[:, -1]
        order = np.lexsort((self._tree.ids[rows], -scores, queries))
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        top_k = order[ranks < self._k]
        self._candidates, self._n_candidates = [(queries[top_k], rows[top_k])], len(
            top_k
        )
        return queries[top_k], rows[top_k], scores[top_k]


def calibrate_factor(
    tree: VantageTree,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    factor: float,
    min_recall: float,
) -> float:
    """Lower `factor` until recall against exact search reaches `min_recall` on a sample of queries, and return it."""
    sample = np.argsort(query_ids)[:: -(-len(queries) // _CALIBRATION_QUERIES)]

    def find_neighbors(trial_factor: float) -> set[tuple]:
        return set(
            zip(
                *KnnSearch(
                    tree, query_ids[sample], queries[sample], k, trial_factor
                ).results()[:2]
            )
        )

    exact_pairs = find_neighbors(1) if factor > 1 and min_recall > 0 else set()
    while (
        exact_pairs
        and factor > 1
        and len(find_neighbors(factor) & exact_pairs) < min_recall * len(exact_pairs)
    ):
        factor = max(1, 0.75 * factor)
    return factor
