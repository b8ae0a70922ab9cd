"""Find links (similar pairs) and near-duplicate groups among documents.

1. Group documents with identical shingle sets into equivalence classes, so each set is searched only once.
2. Count shingles unique to one document and prune classes whose prefix contains nothing else (`singletons`).
3. Index the remaining classes by single shingles and combinations from their prefixes (`signatures`, `index`).
4. Compare classes that share a signature exactly (`verification`) and compute connected components (`components`).

No step samples or truncates, so the result matches an all-pairs comparison, barring 64-bit shingle hash collisions.

All four public functions handle edge cases the same way. Texts that are null or have no words match nothing. Texts are
processed in full regardless of length. Rows are identified by their integer id and their text, so ids may be null or
duplicated; null ids sort last. Empty input produces an empty result.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from farelake.llm.columns import private_name
from farelake.llm.jaccard.index import SignatureIndex
from farelake.llm.jaccard.shingles import shingle_sets
from farelake.llm.jaccard.similarity import Similarity
from farelake.llm.jaccard.singletons import count_singletons
from farelake.llm.texts import Texts, as_bytes, with_text_metrics
from farelake.operators.joins import broadcast_if_small, join_null_safe
from farelake.sources.scratch import Stage, staged, staging

_FIRST_ROW = "min(struct(doc_id IS NULL AS is_null, doc_id, text_hash)) AS first"


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component) for each row.

    Duplicate rows each produce an output row. Other columns are ignored.
    """
    return _assign_groups(docs, similarity, doc_id, text).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate each near-duplicate group to a single row with the smallest id, preserving all columns."""
    is_canonical = expr("doc_id <=> component_id AND text_hash = component_hash")
    id_col = private_name()
    hash_col = private_name()
    canonical_col = private_name()
    duplicate_keys = (
        _assign_groups(docs, similarity, doc_id, text)
        .groupBy(
            col("doc_id").alias(id_col),
            col("text_hash").alias(hash_col),
            is_canonical.alias(canonical_col),
        )
        .count()
        .filter(~col(canonical_col) | (col("count") > 1))
        .drop("count")
    )
    duplicate_keys = broadcast_if_small(duplicate_keys)
    text_hash = xxhash64(as_bytes(text))
    join_cond = col(doc_id).eqNullSafe(col(id_col)) & (text_hash == col(hash_col))
    unique_docs = docs.join(duplicate_keys, join_cond, "left_anti")
    repeated_keys = duplicate_keys.filter(canonical_col)
    if repeated_keys.isEmpty():
        return unique_docs
    canonical_copies = docs.join(repeated_keys, join_cond, "left_semi").withColumn(
        hash_col, text_hash
    )
    return unique_docs.union(
        canonical_copies.dropDuplicates([doc_id, hash_col]).drop(hash_col)
    )


def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Run the similarity join, returning all similar pairs of equivalence classes and each row's class.

    The first DataFrame has `class_id` and the larger `other_class_id`; the second has `doc_id` and `class_id`. A class
    id is a digest of its shingle set, or null for an empty set. Unlike the groups, the number of pairs grows
    quadratically with the number of near duplicates of a text.
    """
    with staging(docs.sparkSession) as stage:
        members, classes, index = _build_index(docs, similarity, doc_id, text, stage)
        links = index.links().join(classes.selectExpr("node", "digest AS one"), "node")
        links = links.join(
            classes.selectExpr("node AS other", "digest AS two"), "other"
        )
        pairs = links.selectExpr(
            "hex(least(one, two)) AS class_id",
            "hex(greatest(one, two)) AS other_class_id",
        )
        return staged(pairs), staged(
            members.selectExpr("doc_id", "hex(digest) AS class_id")
        )


def count_links(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (see `similar_pairs`) and `n_links`, the number of other rows it matches.

    Exact duplicates and repeated rows each count. Counts are aggregated in the verification tasks, so pairs are never
    shuffled or stored, but all pairs of near duplicates are still compared.
    """
    with staging(docs.sparkSession) as stage:
        members, classes, index = _build_index(docs, similarity, doc_id, text, stage)
        class_sizes = (
            members.filter("size > 0").groupBy("digest").agg(count("*").alias("n_rows"))
        )
        weights = stage(classes.select("node", "digest").join(class_sizes, "digest"))
        link_counts = weights.join(
            index.link_counts(weights.drop("digest")), "node", "left"
        )
        link_counts = link_counts.selectExpr(
            "digest", "n_rows - 1 + coalesce(n_links, 0) AS n_links"
        )
        with_counts = members.join(broadcast_if_small(link_counts), "digest", "left")
        return staged(
            with_counts.selectExpr(
                "doc_id", "hex(digest) AS class_id", "coalesce(n_links, 0) AS n_links"
            )
        )


def _assign_groups(
    docs: DataFrame, similarity: Similarity, doc_id: str, text: str
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash` and `n_shingles`, with the id and hash of its group's canonical row."""
    with staging(docs.sparkSession) as stage:
        members, classes, index = _build_index(docs, similarity, doc_id, text, stage)
        labelled = classes.join(index.components(), "node", "left")
        labelled = stage(
            labelled.withColumn("component", coalesce("component", "node"))
        )
        canonical = labelled.groupBy("component").agg(expr(_FIRST_ROW))
        canonical = canonical.selectExpr(
            "component", "first.doc_id AS first_id", "first.text_hash AS first_hash"
        )
        lookup = labelled.join(broadcast_if_small(canonical), "component").select(
            "digest", "first_id", "first_hash"
        )
        return staged(
            members.join(broadcast_if_small(lookup), "digest", "left").selectExpr(
                "doc_id",
                "text_hash",
                "size AS n_shingles",
                "coalesce(first_id, doc_id) AS component_id",
                "coalesce(first_hash, text_hash) AS component_hash",
            )
        )


def _build_index(
    docs: DataFrame, similarity: Similarity, doc_id: str, text: str, stage: Stage
) -> tuple[DataFrame, DataFrame, SignatureIndex]:
    """Return each row's class membership, the classes with a duplicate or possible link, and an index over them."""

    def compute_digests(batches: Iterable[Texts]) -> Iterator[dict]:
        for texts in batches:
            shingles, offsets = shingle_sets(texts, similarity.width)
            spans = pairwise(offsets.tolist())
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end]) if end > start else None
                for start, end in spans
            ]
            yield {"size": np.diff(offsets), "digest": digests}

    def compute_shingles(batches: Iterable[Texts]) -> Iterator[dict]:
        for texts in batches:
            shingles, offsets = shingle_sets(texts, similarity.width)
            yield {
                "shingles": pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
            }

    rows = docs.select(
        col(doc_id).cast("long").alias("doc_id"), as_bytes(text).alias("text")
    )
    rows = rows.withColumn("text_hash", xxhash64("text")).withColumn(
        "owner", coalesce("doc_id", "text_hash")
    )
    members = stage(
        with_text_metrics(
            rows, "text", compute_digests, "size long, digest binary"
        ).drop("text")
    )
    classes = stage(
        _filter_link_candidates(members, rows, similarity, stage)
        .groupBy("digest", "size")
        .agg(expr(_FIRST_ROW))
        .select(
            "digest",
            "size",
            "first.doc_id",
            "first.text_hash",
            monotonically_increasing_id().alias("node"),
        )
    )
    representatives = join_null_safe(
        rows, broadcast_if_small(classes.drop("digest")), ["doc_id", "text_hash"]
    )
    representatives = representatives.select("node", "size", "text").dropDuplicates(
        ["node"]
    )
    sets = stage(
        with_text_metrics(
            representatives, "text", compute_shingles, "shingles array<long>"
        ).drop("text")
    )
    return members, classes, SignatureIndex(sets, similarity, stage)


def _filter_link_candidates(
    members: DataFrame, rows: DataFrame, similarity: Similarity, stage: Stage
) -> DataFrame:
    """Keep members with enough shared shingles. Counts are summed per id, so duplicate ids can only add candidates."""
    n_shingles = members.agg(F.sum("size")).first()[0] or 0
    singletons = count_singletons(
        rows.select("owner", "text"), similarity.width, n_shingles
    )
    signed_counts = members.select("owner", "size").union(
        singletons.select("owner", -col("n_singletons"))
    )
    shared_counts = stage(
        signed_counts.groupBy("owner")
        .agg(F.sum("size").alias("n_shared"))
        .filter("n_shared > 0")
    )
    candidates = members.filter("size > 0").join(shared_counts, "owner")
    return candidates.filter(similarity.may_link(col("n_shared"), col("size")))
