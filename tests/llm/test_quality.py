"""Tests for the quality rules and the quality classifier."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from farelake.llm import queries, statements
from farelake.llm.labels import with_label
from farelake.llm.quality_classifier import (
    discriminant_from_moments,
    fit_discriminant,
    score_quality,
)
from farelake.llm.quality_rules import (
    NgramHashing,
    apply_quality_rules,
    fit_likelihood_ratio,
)
from farelake.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_duckdb,
    generate_noisy_text,
    generate_text,
    table,
)
from tests.support import assert_same_rows, values, collect_tuples

LABELLED_DOC_SCHEMA = "doc_id long, text string, quality int"
EXAMPLES = [(n, generate_text(n), 1) for n in range(60)] + [
    (n, generate_noisy_text(n), 0) for n in range(60, 80)
]


def test_likelihood_ratio_matches_exact_trigram_counts(spark):
    rows = [*EXAMPLES, (None, "ab", None), (None, None, 1)]
    docs = table(spark, rows, LABELLED_DOC_SCHEMA)

    def extract_trigrams(text: str | None) -> list[bytes]:
        content = (text or "").encode()
        return [content[start : start + 3] for start in range(len(content) - 2)]

    raw_counts = Counter(gram for _, text, _ in rows for gram in extract_trigrams(text))
    trusted_counts = Counter(
        gram for _, text, quality in rows if quality for gram in extract_trigrams(text)
    )
    trusted_fraction = trusted_counts.total() / raw_counts.total()
    weights = {
        gram: math.log(
            0.02 + 0.98 * (trusted_counts[gram] + 5) / (n * trusted_fraction + 5)
        )
        for gram, n in raw_counts.items()
    }

    model = fit_likelihood_ratio(
        docs, col("quality") == 1, hashing=NgramHashing(bucket_bits=22)
    )

    for row in apply_quality_rules(docs, model).collect():
        trigrams = extract_trigrams(row.text)
        assert row.log_ratio == pytest.approx(
            sum(map(weights.get, trigrams)) / max(len(trigrams), 1)
        )
        assert row.kept == (row.doc_id is not None and row.quality == 1)


def test_only_base_rules_reject_without_trusted_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        generate_text(2),
        generate_text(2),
    ]
    docs = table(
        spark,
        [(text, "clash", "clash") for text in texts],
        "text string, kept string, trusted string",
    )

    result_df = apply_quality_rules(
        docs, fit_likelihood_ratio(docs, lit(None).cast("boolean"))
    )

    assert values(result_df.where("kept"), "n_words", "log_ratio") == [
        (120, 0),
        (120, 0),
        (30_000, 0),
    ]
    assert values(result_df, "trusted") == ["clash"] * len(texts)
    assert apply_quality_rules(
        docs.limit(0), fit_likelihood_ratio(docs.limit(0), lit(True))
    ).isEmpty()


def test_rules_match_sql_statistics_and_separate_high_from_low_quality(
    spark, sample_dir
):
    result_df = queries.quality_rules(spark, sample_dir)
    expected = run_duckdb(sample_dir, statements.TEXT_STATISTICS)

    assert_same_rows(
        collect_tuples(result_df.select(expected.columns)), expected.fetchall()
    )
    labelled = result_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()
    assert not labelled.kept[labelled.base_failed].any()
    pass_rates = labelled[~labelled.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_duplicate_or_conflicting_labels_do_not_cause_join_fan_out(spark):
    docs = table(
        spark,
        [(1, "a", 9), (2, "b", 9), (3, "c", 9), (None, "d", 9)],
        LABELLED_DOC_SCHEMA,
    )
    labels = table(
        spark,
        [(1, 1), (1, 1), (1, None), (2, 0), (2, 1), (None, 1)],
        "doc_id long, quality int",
    )

    assert values(with_label(docs, labels, "quality"), "text", "quality") == [
        ("a", 1),
        *zip("bcd", [None] * 3),
    ]


def test_scores_match_gaussian_posterior_with_covariance_shrinkage():
    rng = np.random.default_rng(0)
    classes = [
        rng.normal(size=(n, 3)) @ rng.normal(size=(3, 3)) + n / 50 for n in (30, 70)
    ]
    augmented = [np.column_stack((np.ones(len(rows)), rows)) for rows in classes]
    points = rng.normal(size=(20, 3))

    model = discriminant_from_moments(
        np.array([rows.T @ rows for rows in augmented]), pooling=0.3, shrinkage=0.1
    )

    class_covariances = [np.cov(rows.T, bias=True) for rows in classes]
    densities = []
    for rows, covariance in zip(classes, class_covariances):
        blended_cov = 0.7 * covariance + 0.3 * (
            0.3 * class_covariances[0] + 0.7 * class_covariances[1]
        )
        shrunk_cov = 0.9 * blended_cov + np.diag(0.1 * np.diag(blended_cov) + 1e-4)
        deviations = points - rows.mean(axis=0)
        distances = (deviations @ np.linalg.inv(shrunk_cov) * deviations).sum(axis=1)
        densities.append(
            (len(rows) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    assert model.probability(points) == pytest.approx(densities[1] / sum(densities))


def test_edge_cases_get_valid_scores_and_unseen_noise_scores_low(spark):
    model = fit_discriminant(
        table(
            spark,
            [*EXAMPLES, (0, "ignored", None), (0, "ignored", 7)],
            LABELLED_DOC_SCHEMA,
        ),
        "quality",
    )
    texts = [
        generate_text(100),
        generate_text(100),
        generate_noisy_text(101),
        generate_text(102, 30_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = table(
        spark,
        [(n, text, "clash") for n, text in enumerate(texts)],
        "doc_id long, text string, score string",
    )

    scores = [
        score for _, score in values(score_quality(docs, model), "doc_id", "score")
    ]

    assert scores[0] == scores[1] > 0.99 and scores[2] < 0.01
    assert scores[4] == scores[5]
    assert all(0 <= score <= 1 for score in scores)
    assert score_quality(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(("examples", "score"), [([], 0.5), (EXAMPLES[:8], 0.9)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, examples, score):
    model = fit_discriminant(table(spark, examples, LABELLED_DOC_SCHEMA), "quality")

    scored_df = score_quality(
        table(spark, [(1, None), (2, generate_noisy_text(1))]), model
    )
    assert values(scored_df, "score") == pytest.approx([score, score])


def test_classifier_is_accurate_on_held_out_labels(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir).where("held_out")

    labelled = scored_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()
    assert (labelled.predicted == labelled.quality).groupby(
        labelled.quality
    ).mean().min() > 0.9
