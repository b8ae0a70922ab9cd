"""Queries with production settings over a directory of `documents`, `labels`, `pages` and `embeddings` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from farelake.llm import recipe
from farelake.llm.html_extraction import extract_main_text, fit_weights
from farelake.llm.jaccard import Similarity, near_duplicate_groups
from farelake.llm.labels import in_fold, with_label
from farelake.llm.neighbours import build_index, nearest_neighbours
from farelake.llm.quality_classifier import fit_discriminant, score_quality
from farelake.llm.token_counts import count_tokens
from farelake.llm.token_files import read_token_files, write_token_files
from farelake.sources.scratch import new_scratch_path, staged
from farelake.sources.tables import read_table


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), recipe.get_tokenizer_path()
    )
    over_limit = col("n_tokens") > recipe.CONTEXT_TOKENS
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and quality flags, using documents labelled good as the trusted set."""
    scored_df = recipe.evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored_df.select("doc_id", *stat_cols, "base_failed", "kept", "log_ratio")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the weighted mix, with its source's size and target."""
    sizes_df = recipe.measure_sizes(read_table(spark, data_dir, "documents"))
    return (
        recipe.build_source_mix(sizes_df)
        .assign_copies(sizes_df)
        .selectExpr(
            "doc_id",
            "n_words AS size",
            "source_size",
            "target",
            "n_words * copies AS taken",
            "source",
            "copies",
        )
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the data. `score` is the top language's margin."""
    predictions_df = recipe.identify_languages(read_table(spark, data_dir, "documents"))
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", col("margin").alias("score"), "rejected"
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 85% Jaccard similarity on four-word shingles."""
    recipe.use_small_batches(spark)
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), Similarity(width=4, percent=85)
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokenised documents, read them back, and return each one's offset, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        recipe.get_tokenizer_path(),
        recipe.END_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on the pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, fit_weights(pages))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th vector, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        staged(build_index(vectors)), vectors.filter("vec_id % 20 = 0"), k=20
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on the labels of four fifths of the data."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold(0, 5).alias("held_out")
    )
    train_df = with_label(
        docs.filter("NOT held_out"), read_table(spark, data_dir, "labels"), "quality"
    )
    scored_df = score_quality(docs, fit_discriminant(train_df, "quality"))
    return scored_df.select(
        "doc_id",
        "held_out",
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
    )


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch and slot assigned to each token sequence of every document."""
    return recipe.pack_documents(read_table(spark, data_dir, "documents"))
