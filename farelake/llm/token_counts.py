"""Per-document token counts."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from farelake.llm.texts import Texts, with_text_metrics
from farelake.llm.tokenizing import BATCH_BYTES, BroadcastEncoder


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each full text, using the `tokenizers` file at `tokenizer_path`.

    An Arrow UDF reads the texts in batches of `batch_bytes`, splits them at boundaries that no token spans,
    batch-encodes the pieces and returns only the lengths. No shuffle is needed.

    A null or empty text has 0 bytes and 0 tokens. Texts are never truncated, and a text without a safe boundary is
    encoded unsplit. All rows, including duplicates, are preserved with their other columns; existing `n_bytes` and
    `n_tokens` columns are replaced. Empty input produces an empty result.
    """
    broadcast_encoder = BroadcastEncoder(docs.sparkSession, tokenizer_path)

    def compute_counts(batches: Iterable[Texts]) -> Iterator[dict]:
        for texts in batches:
            yield {
                "n_bytes": texts.n_bytes,
                "n_tokens": broadcast_encoder.get().count(texts),
            }

    return with_text_metrics(
        docs, text_col, compute_counts, "n_bytes long, n_tokens long", batch_bytes
    )
