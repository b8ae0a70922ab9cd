"""Tests for source targets, the pivotal sampling step and tree-based source mixing."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import queries, statements
from farelake.llm.mixing import (
    sample_mix,
    repeat_rows,
    source_sizes,
    source_targets,
    transfer_mass,
)
from farelake.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.support import run_duckdb, table
from tests.support import assert_same_rows, values, collect_tuples
from tests.support import settings as spark_settings

DOC_SIZE_SCHEMA = "doc_id long, source string, size long"


def assign_copies(docs, *args, **kwargs):
    return sample_mix(docs, *args, **kwargs).assign_copies(docs)


def test_redistributes_excess_from_capped_sources_by_weight():
    sizes = {"a": 10, "b": 45, "c": 1000, None: 1000, "unwanted": 7}
    weights = {"a": 3, "b": 1, "c": 2, None: 1}

    assert source_targets(sizes, weights, 500, 2) == {
        "a": 20,
        "b": 90,
        "c": 260,
        None: 130,
        "unwanted": 0,
    }
    assert source_targets({"a": 10, "b": 0}, {"a": 1, "b": 1}, 500, 2) == {
        "a": 20,
        "b": 0,
    }


@settings(deadline=None, database=None)
@given(st.tuples(*[st.integers(0, 20)] * 4))
def test_transfer_mass_resolves_one_document_and_is_unbiased(amounts):
    masses = amounts[:2]
    capacities = (amounts[0] + amounts[2], amounts[1] + amounts[3])

    outcomes = np.array(
        [
            transfer_mass(masses, capacities, draw)
            for draw in (np.arange(2000) + 0.5) / 2000
        ]
    )

    assert (outcomes.sum(axis=1) == sum(masses)).all()
    assert ((outcomes >= 0) & (outcomes <= capacities)).all()
    assert ((outcomes == 0) | (outcomes == capacities)).any(axis=1).all()
    assert outcomes.mean(axis=0) == pytest.approx(masses, abs=0.02)


def test_deep_tree_meets_targets_and_is_unbiased_and_deterministic(spark):
    rng = random.Random(0)
    rows = [
        (n, rng.choice(["hot", "hot", "other", None]), rng.choice([3, 200]))
        for n in range(3000)
    ]
    docs = table(spark, rows, DOC_SIZE_SCHEMA)
    sizes = source_sizes(docs, "size")
    targets = {
        source: sizes[source] * Fraction(rate)
        for source, rate in zip(sizes, ("1.3", "0.5", "2"))
    }

    mixed_df = assign_copies(docs, sizes, targets, "size", fan_in=16)

    mixed_pdf = mixed_df.fillna("null").toPandas()
    assert list(sizes) == ["hot", "other", None]
    for source, group in mixed_pdf.groupby("source"):
        rate = group.target.iloc[0] / group.source_size.iloc[0]
        assert (group["size"] * group.copies).sum() == pytest.approx(
            group.target.iloc[0], abs=100.1
        ), source
        assert set(group.copies) == {np.floor(rate), np.ceil(rate)}
        assert group.groupby("size").copies.mean().tolist() == pytest.approx(
            [rate, rate], abs=0.1
        )
    with spark_settings(spark, {BROADCAST_LIMIT_SETTING: "-1"}):
        rerun_df = assign_copies(
            table(spark, rows[::-1], DOC_SIZE_SCHEMA), sizes, targets, "size", fan_in=16
        )
        assert values(rerun_df) == values(mixed_df)
    assert values(
        assign_copies(docs, sizes, targets, "size", seed=1, fan_in=16)
    ) != values(mixed_df)


def test_preserves_edge_case_rows_and_rounds_duplicates_individually(spark):
    rows = [
        (1, "a", None),
        (2, "a", -4),
        (None, "a", 10),
        (None, "a", 10),
        (3, "a", 20),
        (4, "empty", 0),
    ]
    docs = table(
        spark,
        [(*row, "clash", "kept") for row in rows],
        f"{DOC_SIZE_SCHEMA}, copies string, ticket string",
    )
    sizes = source_sizes(docs, "size")

    mixed_df = assign_copies(docs, sizes, {"a": 60, "empty": 0}, "size")

    copies = [copies for _, copies in values(mixed_df, "doc_id", "copies")]
    assert copies == [1, 2, 1, 1, 2, 0]
    assert values(repeat_rows(mixed_df), "ticket") == ["kept"] * sum(copies)
    assert assign_copies(
        docs.limit(0), source_sizes(docs.limit(0), "size"), {}, "size"
    ).isEmpty()
    with pytest.raises(ValueError, match="more than 1 sources"):
        source_sizes(docs, "size", max_sources=1)


def test_heavily_duplicated_row_does_not_skew_total(spark):
    rows = [(n, "hot", 5 + n % 20, "own") for n in range(1000)] + [
        (7, "hot", 20, "same")
    ] * 601
    rows += [(None, "hot", 9, f"text {n}") for n in range(200)]
    sizes = {"hot": sum(row[2] for row in rows)}
    targets = {"hot": sizes["hot"] * Fraction("1.4")}

    def run_mix(input_rows: list[tuple]) -> list[tuple]:
        mixed_df = assign_copies(
            table(spark, input_rows, f"{DOC_SIZE_SCHEMA}, position string"),
            sizes,
            targets,
            "size",
            fan_in=64,
        )
        return values(mixed_df, "doc_id", "position", "size", "copies")

    actual = run_mix(rows)

    assert sum(size * copies for *_, size, copies in actual) == pytest.approx(
        float(targets["hot"]), abs=12.1
    )
    assert sum(copies for _, text, _, copies in actual if text == "same") in (841, 842)
    assert sum(copies for doc_id, *_, copies in actual if doc_id is None) == 280
    with spark_settings(spark, {BROADCAST_LIMIT_SETTING: "-1"}):
        assert run_mix(rows[::-1]) == actual


def test_source_with_only_duplicate_rows_meets_target(spark):
    mixed_df = assign_copies(
        table(spark, [(1, "a", 10)] * 100, DOC_SIZE_SCHEMA),
        {"a": 1000},
        {"a": 250},
        "size",
    )

    assert values(mixed_df, "copies") == [0] * 75 + [1] * 25


def test_query_upsamples_by_50_percent_with_at_most_two_copies_per_document(
    spark, sample_dir
):
    mixed_df = queries.source_mix(spark, sample_dir)
    expected = run_duckdb(sample_dir, statements.SOURCE_SIZES)

    assert_same_rows(
        collect_tuples(mixed_df.select(expected.columns)), expected.fetchall()
    )
    mixed_pdf = mixed_df.toPandas()
    sources = mixed_pdf.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * mixed_pdf["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2 + 1).all()
    assert (mixed_pdf.taken <= 2 * mixed_pdf["size"]).all()
