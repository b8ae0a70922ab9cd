"""Build training batches from raw documents: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from farelake.llm import recipe
from farelake.llm.jaccard import drop_near_duplicates
from farelake.llm.mixing import repeat_rows
from farelake.llm.words import with_word_counts
from farelake.sources.scratch import staged, staging
from farelake.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

StageFunction = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: StageFunction) -> StageFunction:
    """Decorate a stage to call `recipe.use_small_batches` first, so that it also applies to standalone runs."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        recipe.use_small_batches(spark)
        return stage(spark, docs, sf_dir)

    return wrapper


@in_small_batches
def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    return (
        recipe.evaluate_quality(docs, read_table(spark, sf_dir, "labels"))
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


@in_small_batches
def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a confident language prediction, including null texts and texts with no letters.

    Rows with a null `lang` are still classified. If every `lang` is null, there are no training labels and all rows
    are dropped.
    """
    return (
        recipe.identify_languages(docs).filter("NOT rejected").select(DOCUMENT_COLUMNS)
    )


@in_small_batches
def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a single row, the one with the lowest ID, from each cluster of near-duplicates.

    Clusters use an 80% Jaccard similarity threshold on five-word shingles. Documents with no words are always kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


@in_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times to match the target source weights. Null counts as a source."""
    mix = recipe.build_source_mix(recipe.measure_sizes(docs))
    return repeat_rows(mix.assign_copies(with_word_counts(docs))).select(
        DOCUMENT_COLUMNS
    )


@in_small_batches
def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each sequence a batch and slot. Long texts are split; null or empty texts yield only the end token."""
    return recipe.pack_documents(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("jaccard_join", deduplicate),
    ("source_mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory.

    Intermediate results contain only columns from `documents`. Empty input produces empty output at every stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage_fn) = STAGES
    with staging(spark) as materialize:
        for _, stage_fn in intermediate_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        return staged(final_stage_fn(spark, docs, sf_dir))
