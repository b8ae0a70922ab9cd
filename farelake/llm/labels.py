"""Join manual labels to documents and select holdout folds for model evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from farelake.operators.joins import broadcast_if_small


def with_label(
    docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id"
) -> DataFrame:
    """Left-join the `label` column from `labels`. It is null for documents with missing or conflicting labels."""
    resolved_labels = (
        labels.filter(col(doc_id).isNotNull())
        .groupBy(doc_id)
        .agg(when(F.min(label) == F.max(label), F.min(label)).alias(label))
    )
    return docs.drop(label).join(broadcast_if_small(resolved_labels), doc_id, "left")


def in_fold(fold: int, n_folds: int, doc_id: str = "doc_id") -> Column:
    """Return whether the CRC-32 of the id as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return coalesce(crc32(col(doc_id).cast("string")) % n_folds == fold, lit(False))
