"""Tests for the corpus pipeline, per stage on synthetic cases and end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from farelake.sources.scratch import staged
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_noisy_text,
    generate_text,
    table,
)
from tests.support import values

pytestmark = pytest.mark.slow

LABEL_SCHEMA = "doc_id long, quality int"


def test_each_stage_removes_exactly_the_expected_rows(spark, tmp_path):
    clean = [
        (
            n,
            generate_text(n, language=("north", "south")[n % 2]),
            ("north", "south")[n % 2],
        )
        for n in range(60)
    ]
    clean += [(None, generate_text(60), None), (61, generate_text(61, 5000), "north")]
    low_quality = [(n, generate_noisy_text(n), "north") for n in range(100, 110)]
    low_quality += [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS, 200)]
    no_letters = [(300, " ".join(map(str, range(500, 530))), None)]
    duplicates = [
        (400, clean[0][1], "north"),
        (401, f"{clean[1][1]} mire", "south"),
        clean[2],
    ]
    rows = [
        (*row, ("a", "b", None)[n % 3], None, 0, 0)
        for n, row in enumerate(clean + low_quality + no_letters + duplicates)
    ]
    docs = table(spark, rows, f"{DOCUMENT_SCHEMA}, kept int, copies int")
    table(spark, [(n, 1) for n in range(30)], LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    results = []
    for _, run_stage in corpus_pipeline.STAGES:
        docs = staged(run_stage(spark, docs, str(tmp_path)))
        results.append(docs)

    id_counts = [Counter(values(result, "doc_id")) for result in results]
    for actual, expected in zip(
        id_counts, (clean + no_letters + duplicates, clean + duplicates, clean)
    ):
        assert actual == Counter(row[0] for row in expected)
    assert (
        set(id_counts[3].values()) == {1, 2}
        and id_counts[3].keys() <= id_counts[2].keys()
    )
    assert (
        Counter(values(results[4].filter("token_start = 0"), "doc_id")) == id_counts[3]
    )
    assert all(
        result.columns == corpus_pipeline.DOCUMENT_COLUMNS for result in results[:-1]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name, schema in (("documents", DOCUMENT_SCHEMA), ("labels", LABEL_SCHEMA)):
        table(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
