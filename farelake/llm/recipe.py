"""Production settings shared by the standalone queries and the corpus pipeline."""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.llm.labels import in_fold, with_label
from farelake.llm.language_id import identify_language, learn_dictionaries
from farelake.llm.mixing import Mix, sample_mix, source_sizes, source_targets
from farelake.llm.packing import pack_into_batches
from farelake.llm.quality_rules import apply_quality_rules, fit_likelihood_ratio
from farelake.llm.token_counts import count_tokens
from farelake.llm.tokenizing import tokenizer_file
from farelake.llm.words import with_word_counts
from farelake.sources.scratch import staged

CONTEXT_TOKENS = 2048
END_ID = 2

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_MIX_WEIGHTS = (3, 1, 2)
MIX_SIZE_RATIO = 1.5
MAX_REPEATS = 2

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "7m"


def use_small_batches(spark: SparkSession) -> None:
    """Reduce the Arrow batch size for the rest of the session, unless it is already configured.

    Each batch is copied several times off-heap, so the 64 MB default costs hundreds of MB per executor. This matters
    in jobs whose shuffles also fill the heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def get_tokenizer_path() -> str:
    """Return the path to the model's tokenizer file."""
    return tokenizer_file("word_bpe_49k.json")


def evaluate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply the quality rules, using documents with a `quality` label of 1 as the trusted set."""
    labelled_df = with_label(docs.select("doc_id", "text"), labels, "quality")
    return apply_quality_rules(
        docs, fit_likelihood_ratio(labelled_df, col("quality") == 1)
    )


def identify_languages(docs: DataFrame) -> DataFrame:
    """Identify each document's language. One third is marked `held_out` and left out of training for evaluation."""
    docs = docs.withColumn("held_out", in_fold(1, 3))
    return identify_language(docs, learn_dictionaries(docs.filter("NOT held_out")))


def measure_sizes(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and `n_words`, materialised so that sampling the mix does not rescan the texts."""
    return staged(with_word_counts(docs).select("doc_id", "source", "n_words"))


def build_source_mix(sizes_df: DataFrame) -> Mix:
    """Sample the weighted source mix from the output of `measure_sizes`."""
    sizes = source_sizes(sizes_df, "n_words")
    weights = dict(zip(sizes, cycle(SOURCE_MIX_WEIGHTS)))
    targets = source_targets(
        sizes, weights, MIX_SIZE_RATIO * sum(sizes.values()), MAX_REPEATS
    )
    return sample_mix(sizes_df, sizes, targets, "n_words")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences that fit the context length, counting one EOS token each as token files do."""
    counts_df = count_tokens(docs, get_tokenizer_path()).withColumn(
        "n_tokens", col("n_tokens") + 1
    )
    return pack_into_batches(counts_df, max_length=CONTEXT_TOKENS)
