"""Tests for vantage-point tree search against a brute-force reference."""

import math

import numpy as np
import pytest

from farelake.llm import queries, statements, vantage_tree
from farelake.llm.neighbours import build_index, nearest_neighbours
from farelake.llm.vantage_tree import KnnSearch, VantageTree, calibrate_factor
from farelake.sources.scratch import staged
from tests.llm.support import run_duckdb, table
from tests.support import values

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(
    vectors: np.ndarray, query_ids: range, k: int
) -> list[tuple]:
    neighbours = []
    for query in query_ids:
        scores = (vectors * vectors[query]).cumsum(axis=1)[:, -1]
        top_k = [row for row in np.argsort(-scores, kind="stable") if row != query][:k]
        neighbours += [
            (query, rank, row, scores[row]) for rank, row in enumerate(top_k, 1)
        ]
    return neighbours


def search(
    vectors: np.ndarray, n_queries: int, factor: float, leaf_size: int = 16
) -> KnnSearch:
    ids = np.arange(len(vectors))
    return KnnSearch(
        VantageTree.build(ids, vectors, leaf_size),
        ids[:n_queries],
        vectors[:n_queries],
        10,
        factor,
    )


@pytest.mark.parametrize("n_rows", [1, 2, 5, 17, 700])
@pytest.mark.parametrize("dimension", [1, 3, 40])
def test_factor_one_is_exact_with_varying_norms_and_duplicates(
    n_rows, dimension, monkeypatch
):
    monkeypatch.setattr(vantage_tree, "_VALUES_AT_ONCE", 500)
    rng = np.random.default_rng(n_rows)
    vectors = rng.normal(size=(n_rows, dimension)) * rng.lognormal(size=(n_rows, 1))
    vectors[::3] = vectors[0]
    n_queries = min(n_rows, 40)

    actual = search(vectors, n_queries, 1, leaf_size=2).results()

    expected = brute_force_neighbours(vectors, range(n_queries), 10)
    assert list(zip(*actual)) == [
        (query, row, score) for query, _, row, score in expected
    ]


def test_larger_factor_reduces_comparisons_and_keeps_high_recall():
    vectors = np.random.default_rng(0).normal(size=(8000, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    exact, approximate = (search(vectors, 200, factor) for factor in (1, 2))

    assert approximate.n_compared < 0.6 * exact.n_compared < 0.3 * 200 * 8000
    expected, actual = (set(zip(*knn.results()[:2])) for knn in (exact, approximate))
    assert len(actual & expected) >= 0.9 * len(expected)


@pytest.mark.parametrize("rank", [5, 64])
def test_calibration_lowers_factor_when_recall_is_too_low(rank):
    rng = np.random.default_rng(0)
    ids = np.arange(8000)
    vectors = rng.normal(size=(8000, rank)) @ rng.normal(size=(rank, 64))

    calibrated_factor = calibrate_factor(
        VantageTree.build(ids, vectors, 128),
        ids[:400],
        vectors[:400],
        10,
        20,
        min_recall=0.97,
    )

    exact, uncalibrated, calibrated = (
        set(zip(*search(vectors, 400, factor, 128).results()[:2]))
        for factor in (1, 20, calibrated_factor)
    )
    assert calibrated_factor > 1
    assert (
        len(uncalibrated & exact)
        < 0.9 * len(exact)
        < 0.94 * len(exact)
        < len(calibrated & exact)
    )


def test_search_is_exact_across_multiple_shards_and_query_blocks(spark):
    vectors = np.random.default_rng(0).integers(1, 6, size=(300, 4)) * [
        1.0,
        -1.0,
        0.5,
        2.0,
    ]
    df = table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = staged(build_index(df, shard_bytes=10_000, leaf_size=4))

    neighbours_df = nearest_neighbours(
        index, df.filter("vec_id % 5 = 0"), 7, factor=1, block_bytes=4000
    )

    assert index.count() > 5
    assert values(neighbours_df) == brute_force_neighbours(vectors, range(0, 300, 5), 7)


def test_ignores_invalid_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [5.0, 5.0]),
        (3, [1.0]),
        (None, [9.0, 9.0]),
    ]
    df = table(
        spark,
        [(*row, 0, 0) for row in [*rows, *enumerate(invalid_vectors, 10)]],
        f"{VECTOR_SCHEMA}, id int, score int",
    )

    assert values(nearest_neighbours(build_index(df), df, 20)) == [
        (1, 1, 2, -2.0),
        (2, 1, 1, -2.0),
    ]
    assert nearest_neighbours(build_index(df.limit(0)), df, 20).isEmpty()


def test_query_has_high_recall_and_correct_scores(spark, sample_dir):
    expected = {
        row[:2]: row[2]
        for row in run_duckdb(sample_dir, statements.EXACT_NEIGHBOURS).fetchall()
    }

    actual = {
        (query, row): score
        for query, _, row, score in values(queries.similar_vectors(spark, sample_dir))
    }

    common = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(common) >= 0.95 * len(expected)
    assert [actual[pair] for pair in common] == pytest.approx(
        [expected[pair] for pair in common], rel=1e-12
    )
