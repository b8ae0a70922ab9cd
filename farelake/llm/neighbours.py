"""Nearest-neighbour search by inner product, using one vantage-point tree per shard of vectors.

Indexing and search handle edge cases the same way. Rows are dropped if the id is null, or if the vector is null, empty,
all zeros, or contains a null or non-finite value. Rows are deduplicated by id, keeping the smallest vector. Only
vectors of the same dimension are compared. Other columns are ignored, and empty input returns an empty result.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    greatest,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from farelake.llm.vantage_tree import KnnSearch, VantageTree, calibrate_factor
from farelake.operators.joins import broadcast_if_small

_INDEX_SCHEMA = "dimension int, shard long, ids binary, vectors binary, vantages binary, radii binary"
_TREE_TYPES = {"ids": "<i8", "vectors": "<f8", "vantages": "<i8", "radii": "<f8"}

# Size estimates assume at least this dimension, which bounds a group's row count as well as its bytes.
_MIN_DIMENSION = 32


def build_index(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    shard_bytes: int = 8 * 2**20,
    leaf_size: int = 128,
) -> DataFrame:
    """Build an index that can be stored as Parquet. Each row holds one tree over about `shard_bytes` of vectors.

    Rows are hash-partitioned into shards by id, so duplicate vectors do not cause skew.
    """
    if leaf_size < 2:
        raise ValueError("A leaf must hold at least two vectors")

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = VantageTree.build(*_to_numpy(shard), leaf_size)
        serialised = {
            name: [getattr(tree, name).astype(dtype).tobytes()]
            for name, dtype in _TREE_TYPES.items()
        }
        return pa.table(
            {
                "dimension": shard["dimension"][:1],
                "shard": shard["part"][:1],
                **serialised,
            }
        )

    shards = _partition_vectors(vectors, vec_id, embedding, shard_bytes).groupBy(
        "dimension", "part"
    )
    return shards.applyInArrow(build_tree, _INDEX_SCHEMA)


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    factor: float = 4.0,
    min_recall: float = 0.97,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    block_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for the top `k` neighbours found per query, excluding its own id.

    `score` is the exact inner product in double precision, and ties go to the smaller id. With `factor` 1 the search is
    exact; larger factors prune more of each tree. The loss in recall depends on the data, so the factor is lowered per
    tree until a trial search reaches `min_recall`. Set `min_recall` to 0 to disable this calibration.

    Queries are joined to every shard in blocks of `block_bytes`, so a task holds one tree and one block at a time, and
    neither side is broadcast. `index` is read twice, so persist it first.
    """
    if k < 1 or factor < 1:
        raise ValueError(
            "Both the number of neighbours and the pruning factor must be at least 1"
        )

    def serialise_block(block: pa.Table) -> pa.Table:
        ids, vectors = _to_numpy(block)
        serialised = {
            "query_ids": [ids.astype("<i8").tobytes()],
            "queries": [vectors.astype("<f8").tobytes()],
        }
        return pa.table({"dimension": block["dimension"][:1], **serialised})

    def search_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            shape = (-1, row["dimension"].as_py())
            arrays = {
                name: np.frombuffer(row[name].as_buffer(), dtype)
                for name, dtype in _TREE_TYPES.items()
            }
            tree = VantageTree(**arrays | {"vectors": arrays["vectors"].reshape(shape)})
            ids = np.frombuffer(row["query_ids"].as_buffer(), "<i8")
            vectors = np.frombuffer(row["queries"].as_buffer(), "<f8").reshape(shape)
            results = KnnSearch(
                tree,
                ids,
                vectors,
                k,
                calibrate_factor(tree, ids, vectors, k, factor, min_recall),
            ).results()
            yield pa.record_batch(list(results), names=["query_id", "vec_id", "score"])

    blocks = _partition_vectors(queries, vec_id, embedding, block_bytes).groupBy(
        "dimension", "part"
    )
    blocks = blocks.applyInArrow(
        serialise_block, "dimension int, query_ids binary, queries binary"
    )
    block_shard_pairs = blocks.join(
        broadcast_if_small(index.select("dimension", "shard")), "dimension"
    )
    search_inputs = block_shard_pairs.join(index.hint("merge"), ["dimension", "shard"])
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        search_inputs.mapInArrow(
            search_shards, "query_id long, vec_id long, score double"
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _partition_vectors(
    df: DataFrame, vec_id: str, embedding: str, partition_bytes: int
) -> DataFrame:
    """Return valid rows as `id`, `vector`, `dimension` and `part`, a hash partition of about `partition_bytes`."""
    valid_df = (
        df.select(col(vec_id).cast("long").alias("id"), col(embedding).alias("vector"))
        .filter("id IS NOT NULL AND exists(vector, x -> x != 0)")
        .filter("forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dimension", size("vector"))
    )
    total_bytes = count("*") * 8 * greatest("dimension", lit(_MIN_DIMENSION))
    partition_counts = df.select(size(embedding).alias("dimension")).groupBy(
        "dimension"
    )
    partition_counts = partition_counts.agg(
        ceil(total_bytes / partition_bytes).alias("n_parts")
    )
    return valid_df.join(broadcast_if_small(partition_counts), "dimension").withColumn(
        "part", pmod(xxhash64("id"), "n_parts")
    )


def _to_numpy(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)
