"""Document quality filtering with heuristic rules and an n-gram likelihood ratio of trusted text to the raw corpus."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from farelake.llm.text_statistics import SCHEMA as STATISTICS_SCHEMA
from farelake.llm.text_statistics import text_statistics
from farelake.llm.texts import Texts, as_bytes, segment_sums, with_text_metrics
from farelake.llm.words import HASH_INCREMENT, Words, sliding_window_ints

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Reject a document if its n-grams are on average less than 0.7 times as likely in trusted text as in the corpus.
DEFAULT_LOG_RATIO_THRESHOLD = float(np.log(0.7))

# Additive smoothing for each bucket's observed and expected trusted counts, so that rare n-grams score as neutral.
_PRIOR_COUNT = 5.0
# Weight of the raw distribution mixed into the trusted one. Bounds the penalty per n-gram regardless of corpus size.
_RAW_SHARE = 0.02


@dataclass(frozen=True)
class NgramHashing:
    """Hashes n-grams of `order` bytes into `2**bucket_bits` buckets.

    Byte n-grams need no vocabulary, work for every script, and are few enough to estimate from a small trusted set.
    """

    order: int = 3
    bucket_bits: int = 18

    def __post_init__(self):
        if not (1 <= self.order <= 8 and 1 <= self.bucket_bits <= 22):
            raise ValueError(
                "N-grams have 1 to 8 bytes, and bucket numbers 1 to 22 bits"
            )

    @property
    def n_buckets(self) -> int:
        """The number of buckets."""
        return 2**self.bucket_bits

    def buckets(self, texts: Texts) -> np.ndarray:
        """Return the bucket of the n-gram starting at each byte, or `n_buckets` if it runs past the end of its text."""
        hashes = sliding_window_ints(texts.data, "<u8") & np.uint64(256**self.order - 1)
        hashes *= HASH_INCREMENT
        hashes >>= np.uint64(64 - self.bucket_bits)
        for from_end in range(1, self.order):
            hashes[texts.offsets[1:][texts.n_bytes >= from_end] - from_end] = (
                self.n_buckets
            )
        return hashes.view(np.int64)


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log-likelihood ratios of trusted text to the raw corpus."""

    hashing: NgramHashing
    log_ratios: np.ndarray


def fit_likelihood_ratio(
    docs: DataFrame,
    trusted_condition: Column,
    text_col: str = "text",
    hashing: NgramHashing = NgramHashing(),
) -> LikelihoodRatio:
    """Fit the model by counting n-grams in all `docs` and in those matching `trusted_condition`, in a single scan.

    Each task pre-aggregates its counts by bucket, so shuffle and model size are bounded by the number of buckets.
    A null text has no n-grams, and a null condition is treated as false. Without any trusted text, every ratio is 1.
    """

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, hashing.n_buckets + 1), np.int64)
        for batch in batches:
            is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
            for class_counts, mask in zip(counts, (is_trusted, ~is_trusted)):
                for texts in Texts.of(batch["text"].filter(mask)).batches():
                    class_counts += np.bincount(
                        hashing.buckets(texts), minlength=len(class_counts)
                    )
        seen = np.flatnonzero(counts[:, :-1].any(axis=0))
        yield pa.record_batch(
            {
                "bucket": seen,
                "trusted": counts[0, seen],
                "raw": counts[:, seen].sum(axis=0),
            }
        )

    totals = (
        docs.select(
            as_bytes(text_col).alias("text"),
            coalesce(trusted_condition, lit(False)).alias("trusted"),
        )
        .mapInArrow(count_ngrams, "bucket long, trusted long, raw long")
        .groupBy("bucket")
        .agg(F.sum("trusted").alias("trusted"), F.sum("raw").alias("raw"))
        .toArrow()
    )
    observed = totals["trusted"].to_numpy()
    raw = totals["raw"].to_numpy()
    expected = raw * (observed.sum() / max(raw.sum(), 1))
    ratios = (observed + _PRIOR_COUNT) / (expected + _PRIOR_COUNT)
    log_ratios = np.zeros(hashing.n_buckets)
    log_ratios[totals["bucket"].to_numpy()] = np.log(
        _RAW_SHARE + (1 - _RAW_SHARE) * ratios
    )
    return LikelihoodRatio(hashing, log_ratios)


def apply_quality_rules(
    docs: DataFrame,
    model: LikelihoodRatio,
    threshold: float = DEFAULT_LOG_RATIO_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add the text statistics, `log_ratio`, and the `base_failed` and `kept` flags to each document, without a shuffle.

    `log_ratio` is the mean over all n-grams in the text. `base_failed` flags texts with fewer than 10 words, or with
    over 20% of their words in repeated spans. `kept` is true if both checks pass and `log_ratio >= threshold`.

    A null or empty text has zero counts and a `log_ratio` of 0, and fails the minimum word count. Results depend only
    on the text and the model, so duplicate rows are preserved and get identical results. Existing columns are preserved
    unless they share a name with an output column. Empty input produces an empty result.
    """

    def compute_metrics(batches: Iterable[Texts]) -> Iterator[dict]:
        weights = np.append(model.log_ratios, 0.0)
        for texts in batches:
            log_ratio_sums = segment_sums(
                weights[model.hashing.buckets(texts)], texts.offsets
            )
            ngram_counts = np.maximum(texts.n_bytes - model.hashing.order + 1, 1)
            yield text_statistics(Words(texts)) | {
                "log_ratio": log_ratio_sums / ngram_counts
            }

    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored_df = with_text_metrics(
        docs, text_col, compute_metrics, f"{STATISTICS_SCHEMA}, log_ratio double"
    )
    return scored_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("log_ratio") >= threshold),
        }
    )
