"""Score document quality with regularised quadratic discriminant analysis (QDA) over a few text statistics."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farelake.llm.text_statistics import count_bytes, text_statistics
from farelake.llm.texts import Texts, as_bytes, segment_sums, with_text_metrics
from farelake.llm.words import Words

N_FEATURES = 12

_SHORT_WORD_BYTES = 3
# Additive smoothing: pseudocounts for a few ordinary words keep the ratios of very short texts from being extreme.
_PLAIN_WORDS = 10
_PLAIN_SHORT_WORDS = 3
_PLAIN_CHARS = 50
# Prevents a feature with zero variance in training from dominating the score.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class ClassDensity:
    """A class-conditional Gaussian weighted by its prior. The covariance is stored as its inverse Cholesky factor."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray
    log_weight: float

    @classmethod
    def of(
        cls, prior: float, mean: np.ndarray, covariance: np.ndarray
    ) -> "ClassDensity":
        """Build the density from the Cholesky decomposition of `covariance`."""
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            float(np.log(prior) - np.log(np.diag(cholesky)).sum()),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the prior-weighted log density of each row, up to a constant shared by all classes."""
        # Unlike a matrix product, `einsum` gives the same floating-point result wherever a row is in the batch.
        whitened = np.einsum("ij,nj->ni", self.inverse_cholesky, features - self.mean)
        return self.log_weight - 0.5 * (whitened**2).sum(axis=1)


@dataclass(frozen=True)
class Discriminant:
    """A binary classifier holding the class densities for label 0 (`poor`) and label 1 (`good`)."""

    poor: ClassDensity
    good: ClassDensity

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row."""
        return np.exp(
            -np.logaddexp(
                0, self.poor.log_density(features) - self.good.log_density(features)
            )
        )


def document_features(texts: Texts) -> np.ndarray:
    """Return one feature row per text, using log sizes and arcsine square root ratios to bring both closer to Gaussian."""
    words = Words(texts)
    stats = text_statistics(words)
    n_words = stats["n_words"] + _PLAIN_WORDS
    n_chars = stats["word_chars"] + _PLAIN_CHARS
    n_lines = count_bytes(texts, b"\n") + 1
    is_consecutive_repeat = np.zeros(len(words.hashes) + 1, bool)
    is_consecutive_repeat[1:-1] = words.hashes[1:] == words.hashes[:-1]
    is_consecutive_repeat[words.offsets] = False
    sizes = [n_words, n_chars / n_words, n_words / n_lines]
    ratios = [
        stats["n_symbols"] / n_chars,
        count_bytes(texts, string.ascii_uppercase.encode()) / n_chars,
        count_bytes(texts, string.digits.encode()) / n_chars,
        count_bytes(texts, b".,;:") / n_chars,
        count_bytes(texts, b"!?") / n_chars,
        (
            segment_sums(words.lengths <= _SHORT_WORD_BYTES, words.offsets)
            + _PLAIN_SHORT_WORDS
        )
        / n_words,
        segment_sums(is_consecutive_repeat[:-1], words.offsets) / n_words,
        stats["n_repeat_words"] / n_words,
        stats["n_dup_lines"] / n_lines,
    ]
    return np.column_stack([*np.log1p(sizes), *np.arcsin(np.sqrt(ratios))])


def fit_discriminant(
    docs: DataFrame,
    label: str,
    text: str = "text",
    pooling: float = 0.5,
    shrinkage: float = 0.05,
) -> Discriminant:
    """Fit the model on rows whose `label` is 0 or 1. Rows with any other label, including null, are ignored.

    Each class covariance is shrunk towards the pooled covariance by `pooling`, then towards its own diagonal by
    `shrinkage`. Tasks aggregate second moments, so only two small matrices are collected. Rows are not deduplicated.
    If a class has no examples, every text scores the smoothed prior of label 1, which is 0.5 if both classes are empty.
    """
    dim = N_FEATURES + 1

    def accumulate_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((2, dim, dim))
        for batch in batches:
            for class_label, class_moments in enumerate(moments):
                for texts in Texts.of(
                    batch["text"].filter(batch["label"].to_numpy() == class_label)
                ).batches():
                    design_matrix = np.column_stack(
                        (np.ones(len(texts)), document_features(texts))
                    )
                    class_moments += design_matrix.T @ design_matrix
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "moment": moments.ravel()}
        )

    moment_sums = (
        docs.filter(col(label).cast("double").isin(0, 1))
        .select(as_bytes(text).alias("text"), col(label).cast("int").alias("label"))
        .mapInArrow(accumulate_moments, "cell long, moment double")
        .groupBy("cell")
        .sum("moment")
    )
    moments = np.zeros((2, dim, dim))
    for flat_index, moment in moment_sums.collect():
        moments.flat[flat_index] = moment
    return discriminant_from_moments(moments, pooling, shrinkage)


def discriminant_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> Discriminant:
    """Build the model from `moments[label]`, the sum of `x x^T` over each class, where `x = [1, *features]`."""
    counts = moments[:, 0, 0]
    identity = np.eye(moments.shape[1] - 1)
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return Discriminant(
            *(
                ClassDensity.of(prior, np.zeros(len(identity)), identity)
                for prior in priors
            )
        )

    means = moments[:, 0, 1:] / counts[:, None]
    scatters = [
        moment[1:, 1:] - count * np.outer(mean, mean)
        for moment, count, mean in zip(moments, counts, means)
    ]
    pooled_cov = sum(scatters) / counts.sum()
    densities = []
    for prior, count, mean, scatter in zip(priors, counts, means, scatters):
        blended_cov = (1 - pooling) * scatter / count + pooling * pooled_cov
        shrunk_cov = (1 - shrinkage) * blended_cov + (
            shrinkage * blended_cov + _MIN_VARIANCE
        ) * identity
        densities.append(ClassDensity.of(prior, mean, shrunk_cov))
    return Discriminant(*densities)


def score_quality(
    docs: DataFrame, model: Discriminant, text: str = "text"
) -> DataFrame:
    """Add `score`, the predicted probability (0 to 1) of label 1 for the full text, without a shuffle.

    Null texts are scored as empty strings, whose statistics are all 0. Identical texts get identical scores. All rows
    and other columns are preserved; an existing `score` column is overwritten. Empty input returns an empty result.
    """

    def score_batches(batches: Iterable[Texts]) -> Iterator[dict]:
        for texts in batches:
            yield {"score": model.probability(document_features(texts))}

    return with_text_metrics(docs, text, score_batches, "score double")
