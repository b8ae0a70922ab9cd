"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from farelake.llm import queries, statements
from farelake.llm.jaccard import (
    Similarity,
    count_links,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from farelake.llm.jaccard.components import connected_components
from farelake.llm.jaccard.shingles import shingle_sets
from farelake.llm.jaccard.signatures import prefix_signatures
from farelake.llm.jaccard.singletons import count_singletons
from farelake.operators.joins import BROADCAST_LIMIT_SETTING
from farelake.sources.scratch import staging
from tests.llm.support import EDGE_CASE_TEXTS, batch, run_duckdb, generate_text, table
from tests.support import assert_same_rows, settings, values, collect_tuples

# Use low limits so that a small corpus exercises shingle pairs and triples, and groups that span many blocks.
STRESS_SIMILARITY = Similarity(
    width=3, percent=70, class_limits=(2, 12), block_shingles=4096
)


def get_shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + bool(words))
    )


def brute_force_similar_pairs(
    texts: list[str | None], similarity: Similarity
) -> set[tuple[int, int]]:
    doc_shingles = [get_shingles(text, similarity.width) for text in texts]
    return {
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(doc_shingles), 2)
        if left and 100 * len(left & right) >= similarity.percent * len(left | right)
    }


def label_connected_components(n_nodes: int, edges: set[tuple[int, int]]) -> list[int]:
    labels = list(range(n_nodes))
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = [f"w{rng.randrange(5)}"] * rng.randint(0, 2)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus() -> list[str | None]:
    """Near-duplicates above and below the threshold, a long transitive chain, shared passages, and edge cases."""
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text(1, 80), rng.randint(1, 7), rng)
        for _ in range(70)
    ]
    chain = [generate_text(2, 60)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    overlapping = [
        f"{generate_text(3, 40)} {generate_text(100 + n, n % 20)}" for n in range(40)
    ]
    short_texts = [" ".join(rng.choices("abA", k=rng.randint(1, 7))) for _ in range(60)]
    texts += (
        chain
        + overlapping
        + short_texts
        + [generate_text(n) for n in range(10, 30)]
        + [generate_text(10).upper()] * 5
        + EDGE_CASE_TEXTS * 2
    )
    texts += [
        generate_text(4, 9000),
        apply_random_edits(generate_text(4, 9000), 300, rng),
    ]
    rng.shuffle(texts)
    return texts


def test_shingle_hashing_preserves_set_and_intersection_sizes(corpus):
    hashes, offsets = shingle_sets(batch(corpus), 4)

    actual = [set(hashes[start:end].tolist()) for start, end in pairwise(offsets)]
    expected = [get_shingles(text, 4) for text in corpus]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert [len(a & b) for a, b in combinations(actual, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]


@pytest.mark.parametrize("percent", [30, 80, 85, 100])
@pytest.mark.parametrize("class_limits", [(), (3,), (3, 6), (2, 4, 6)])
def test_sets_at_threshold_share_a_signature_within_size_bounds(percent, class_limits):
    similarity = Similarity(percent=percent, class_limits=class_limits)
    rng = np.random.default_rng(percent)
    for overlap in [*range(1, 70), *rng.integers(70, 600, 30).tolist()]:
        n_unshared = overlap * 100 // percent - overlap
        shingles = rng.integers(0, 2**64, overlap + n_unshared, np.uint64)
        frequencies = rng.integers(rng.integers(2, 9), 9, len(shingles))
        if rng.random() < 0.5:
            frequencies[overlap:] = 2
        split = overlap + rng.integers(0, n_unshared + 1)
        indices = [np.r_[:split], np.r_[:overlap, split : len(shingles)]]

        left, right = (
            dict(
                zip(
                    *prefix_signatures(
                        len(idx), shingles[idx], frequencies[idx], similarity
                    )
                )
            )
            for idx in indices
        )

        assert any(
            left[key] >= len(indices[1]) and right[key] >= len(indices[0])
            for key in left.keys() & right.keys()
        )


def test_frequent_shingles_are_indexed_only_in_combinations():
    shingles = np.random.default_rng(0).integers(0, 2**64, 200, np.uint64)

    rare, _ = prefix_signatures(200, shingles, np.full(200, 2), Similarity())
    frequent, _ = prefix_signatures(200, shingles, np.full(200, 100), Similarity())

    assert len(rare) == 41 and np.isin(rare, shingles).all()
    assert len(frequent) >= 41 and not np.isin(frequent, shingles).any()


@pytest.mark.parametrize("fan_out", [7, 2048])
def test_singletons_are_counted_across_tasks(spark, corpus, fan_out):
    df = table(
        spark,
        [(n, (text or "").encode()) for n, text in enumerate(corpus)],
        "owner long, text binary",
    )
    doc_shingles = [get_shingles(text, 3) for text in corpus]
    doc_freq = Counter(shingle for shingles in doc_shingles for shingle in shingles)

    actual = dict(
        values(
            count_singletons(df, 3, doc_freq.total(), 300, fan_out)
            .groupBy("owner")
            .sum("n_singletons")
        )
    )

    assert [actual.get(n, 0) for n in range(len(doc_shingles))] == [
        sum(doc_freq[shingle] == 1 for shingle in shingles) for shingles in doc_shingles
    ]


def test_connected_components_of_shuffled_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = {
        *pairwise(path),
        *((99, n) for n in range(70, 99)),
        (100, 100),
        (101, 102),
        (102, 101),
    }

    with staging(spark) as stage:
        actual = dict(
            values(
                connected_components(
                    table(spark, list(edges), "node long, other long"), stage
                )
            )
        )

    assert actual == {
        node: label
        for node, label in enumerate(label_connected_components(103, edges))
        if label != node
    }


@pytest.mark.slow
def test_groups_match_brute_force_with_broadcast_disabled(spark, corpus):
    with settings(spark, {BROADCAST_LIMIT_SETTING: "-1"}):
        actual = values(
            near_duplicate_groups(
                table(spark, list(enumerate(corpus))), STRESS_SIMILARITY
            )
        )

    labels = label_connected_components(
        len(corpus), brute_force_similar_pairs(corpus, STRESS_SIMILARITY)
    )
    assert actual == [
        (n, len(get_shingles(text, 3)), labels[n]) for n, text in enumerate(corpus)
    ]


@pytest.mark.slow
def test_similarity_join_has_no_missing_or_duplicate_pairs(spark, corpus):
    pairs, members = similar_pairs(
        table(spark, list(enumerate(corpus))), STRESS_SIMILARITY
    )

    class_by_doc = dict(values(members))
    expected = {
        tuple(sorted({class_by_doc[i], class_by_doc[j]}))
        for i, j in brute_force_similar_pairs(corpus, STRESS_SIMILARITY)
    }
    assert values(pairs) == sorted(pair for pair in expected if len(pair) == 2)
    assert len(set(class_by_doc.values())) == len(
        {get_shingles(text, 3) for text in corpus}
    )


@pytest.mark.slow
def test_link_counts_match_brute_force_with_duplicates_and_null_ids(spark, corpus):
    rows = list(enumerate(corpus))
    rows += rows[:30] + [(None, text) for text in corpus[20:40]]

    actual = values(
        count_links(table(spark, rows), STRESS_SIMILARITY), "doc_id", "n_links"
    )

    degrees = Counter(
        node
        for edge in brute_force_similar_pairs(
            [text for _, text in rows], STRESS_SIMILARITY
        )
        for node in edge
    )
    assert Counter(actual) == Counter(
        (doc_id, degrees[n]) for n, (doc_id, _) in enumerate(rows)
    )


@pytest.mark.slow
def test_link_counts_are_empty_for_empty_input(spark):
    assert count_links(table(spark, [])).isEmpty()


@pytest.mark.slow
def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a = generate_text(1)
    text_b = generate_text(2)
    text_c = generate_text(3)
    expected = [
        (None, None),
        (None, text_c),
        (4, text_a),
        (4, text_b),
        (7, ""),
        (8, ""),
    ]
    duplicates = [(4, text_a), (5, f"{text_a} more"), (None, text_b), (None, text_c)]
    docs = table(
        spark,
        [(*row, "clash") for row in duplicates + expected],
        "doc_id long, text string, component_id string",
    )

    assert Counter(values(drop_near_duplicates(docs))) == Counter(
        (*row, "clash") for row in expected
    )


@pytest.mark.slow
def test_jaccard_groups_query_matches_duckdb(spark, sample_dir):
    expected = run_duckdb(sample_dir, statements.JACCARD_GROUPS).fetchall()

    assert_same_rows(
        collect_tuples(queries.jaccard_groups(spark, sample_dir)), expected
    )
