"""Inverted signature index for finding links (similar pairs) between distinct shingle sets.

Candidate pairs are never materialized. Sets that share signatures are partitioned into blocks of bounded size, and each
task verifies a tile: one block, or two blocks that share a signature. This distributes a near-duplicate group of any
size across many tasks.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from farelake.llm.jaccard.components import connected_components
from farelake.llm.jaccard.signatures import prefix_signatures
from farelake.llm.jaccard.similarity import Similarity
from farelake.llm.jaccard.verification import tile_link_counts, tile_links
from farelake.llm.texts import (
    chunk_ranges,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from farelake.operators.joins import broadcast_if_small
from farelake.sources.scratch import Stage

# Minimum block capacity used by each set. This bounds the sets per block, and so the size of a tile's overlap matrix.
_MIN_ROOM = 1024
_SHINGLES_PER_BATCH = 2**18


class SignatureIndex:
    """An inverted index over `sets`, which has a unique `node` id, a `size` and a `shingles` array per row."""

    def __init__(self, sets: DataFrame, similarity: Similarity, stage: Stage):
        self._similarity, self._stage = similarity, stage
        self._profiles = stage(self._shared_shingles(sets))
        self._postings = stage(self._shared_postings())
        # Assign each set to the leader of its most frequent signature.
        followers = self._postings.groupBy("node", "size").agg(
            max_by("leader", "n_postings").alias("leader")
        )
        self._followers = stage(followers)

    def links(self) -> DataFrame:
        """Return each link exactly once, as `node` and `other`."""
        return self._verify(self._all_tiles(), spanning_only=False)

    def link_counts(self, weights: DataFrame) -> DataFrame:
        """Return `node` and `n_links` for each linked set, weighting each match by its `n_rows` in `weights`."""
        similarity = self._similarity
        tiles = self._filled(self._all_tiles().join(weights, "node"))
        tile_counts = tiles.applyInArrow(
            lambda tile: tile_link_counts(tile, similarity), "node long, n_links long"
        )
        return tile_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))

    def components(self) -> DataFrame:
        """Return `node` and `component` for each linked set, excluding the smallest node of each component.

        Each block is first verified together with its leader, which connects a near-duplicate group in linear time.
        Sets that are not connected to their leader then move to separate blocks, and two blocks are compared only if a
        signature is still shared by sets in different components.
        """
        blocks = self._deal_into_blocks(self._followers, "leader")
        members = blocks.selectExpr(
            "explode(array(node, leader)) AS node", "block"
        ).distinct()
        first_pass = connected_components(
            self._verify(_tiles_within_blocks(members), spanning_only=True), self._stage
        )

        labelled = (
            self._followers.join(first_pass, "node", "left")
            .join(first_pass.toDF("leader", "led"), "leader", "left")
            .withColumn("component", coalesce("component", "node"))
            .withColumn("is_apart", col("component") != coalesce("led", "leader"))
        )
        blocks = self._deal_into_blocks(self._stage(labelled), "leader", "is_apart")
        assignments = self._tiles_between_blocks(blocks).unionByName(
            _tiles_within_blocks(blocks.filter("is_apart"))
        )
        return connected_components(
            self._verify(assignments, spanning_only=True).union(first_pass), self._stage
        )

    def _shared_shingles(self, sets: DataFrame) -> DataFrame:
        """Return the shingles that each candidate set shares with other sets, and the number of sets containing each."""
        exploded = sets.select("node", "size", explode("shingles").alias("shingle"))
        # Materialize the counts so both sides of the join are shuffled; otherwise Spark cannot split skewed keys.
        counts = self._stage(
            exploded.groupBy("shingle")
            .agg(count("*").alias("frequency"))
            .filter("frequency > 1")
        )
        candidates = (
            exploded.join(counts, "shingle")
            .repartition("node")
            .groupBy("node", "size")
            .agg(collect_list(struct("shingle", "frequency")).alias("shared"))
            .filter(
                self._similarity.may_link(F.size("shared").cast("long"), col("size"))
            )
        )
        return candidates.mapInArrow(
            _pack_shared, "node long, size long, shingles binary, frequencies binary"
        )

    def _shared_postings(self) -> DataFrame:
        """Return the postings that could produce a match, with their signature's posting count and leader.

        The leader is the set with the least unique content, which makes it the most likely to match the others.
        """
        map_fn = partial(_compute_signatures, similarity=self._similarity)
        postings = self._stage(
            self._profiles.mapInArrow(
                map_fn, "signature long, node long, size long, reach long"
            )
        )
        signature_stats = postings.groupBy("signature").agg(
            count("*").alias("n_postings"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            max_by(
                "node", expr("reach / size + pmod(xxhash64(node), 1000003) * 1e-13")
            ).alias("leader"),
        )
        shared = postings.join(
            self._stage(signature_stats.filter("n_postings > 1")), "signature"
        )
        return shared.filter("size <= most_reach AND least_size <= reach").drop(
            "least_size", "most_reach"
        )

    def _deal_into_blocks(self, followers: DataFrame, *keys: str) -> DataFrame:
        """Add a `block` id for each group of `keys`, hash-partitioning oversized groups into multiple blocks."""
        total_size = F.sum(greatest("size", lit(_MIN_ROOM)))
        splits = followers.groupBy(*keys).agg(
            ceil(total_size / self._similarity.block_shingles).alias("n_parts")
        )
        salt = pmod(xxhash64("node"), coalesce("n_parts", lit(1)))
        with_splits = followers.join(
            broadcast_if_small(splits.filter("n_parts > 1")), list(keys), "left"
        )
        return with_splits.withColumn("block", xxhash64(*keys, salt))

    def _tiles_between_blocks(self, labelled: DataFrame) -> DataFrame:
        """Return tile assignments covering every candidate pair that differs in both block and component."""
        postings = self._postings.join(
            broadcast_if_small(labelled.select("node", "block", "component")), "node"
        )
        is_pending = expr(
            "min(component) != max(component) AND min(block) != max(block)"
        )
        pending = (
            postings.groupBy("signature")
            .agg(is_pending.alias("is_open"))
            .filter("is_open")
            .select("signature")
        )
        postings = self._stage(postings.join(broadcast_if_small(pending), "signature"))

        block_stats = self._stage(
            postings.groupBy("signature", "block").agg(
                expr(
                    "if(min(component) = max(component), min(component), NULL) AS only_component"
                ),
                F.min("size").alias("size"),
                F.max("reach").alias("reach"),
            )
        )
        tiles = (
            block_stats.alias("a")
            .join(block_stats.alias("b"), "signature")
            .filter("a.block < b.block AND a.size <= b.reach AND b.size <= a.reach")
            .filter("(a.only_component = b.only_component) IS NOT TRUE")
            .selectExpr("a.block AS left", "b.block AS right")
            .distinct()
        )
        tile_sides = tiles.selectExpr(
            "left", "right", "stack(2, left, true, right, false) AS (block, is_left)"
        )
        return tile_sides.join(
            postings.select("node", "block").distinct(), "block"
        ).drop("block")

    def _all_tiles(self) -> DataFrame:
        """Return tile assignments covering every candidate pair exactly once."""
        blocks = self._deal_into_blocks(self._followers, "leader")
        cross_block_tiles = self._tiles_between_blocks(
            blocks.withColumn("component", col("node"))
        )
        return _tiles_within_blocks(blocks).unionByName(cross_block_tiles)

    def _filled(self, assignments: DataFrame) -> GroupedData:
        return assignments.join(self._profiles.drop("frequencies"), "node").groupBy(
            "left", "right"
        )

    def _verify(self, assignments: DataFrame, spanning_only: bool) -> DataFrame:
        similarity = self._similarity
        tiles = self._filled(assignments)
        return tiles.applyInArrow(
            lambda tile: tile_links(tile, similarity, spanning_only),
            "node long, other long",
        )


def _tiles_within_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.selectExpr(
        "node", "block AS left", "block AS right", "true AS is_left"
    )


def _pack_shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = lengths_to_offsets(batch["shared"].value_lengths().to_numpy())
        shared = batch["shared"].flatten()
        yield pa.record_batch(
            {
                "node": batch["node"],
                "size": batch["size"],
                "shingles": pack_binary(shared.field("shingle").to_numpy(), offsets),
                "frequencies": pack_binary(
                    shared.field("frequency").to_numpy(), offsets
                ),
            }
        )


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, sizes = batch["node"].to_numpy(), batch["size"].to_numpy()
        shingles, offsets = unpack_binary(batch["shingles"], np.uint64)
        frequencies, _ = unpack_binary(batch["frequencies"], np.int64)
        for first, last in chunk_ranges(offsets, _SHINGLES_PER_BATCH):
            results = [
                prefix_signatures(
                    size, shingles[start:end], frequencies[start:end], similarity
                )
                for size, (start, end) in zip(
                    sizes[first:last].tolist(), pairwise(offsets[first : last + 1])
                )
            ]
            signatures, max_match_sizes = zip(*results)
            row_indices = np.repeat(np.arange(first, last), list(map(len, signatures)))
            yield pa.record_batch(
                {
                    "signature": np.concatenate(signatures).view(np.int64),
                    "node": nodes[row_indices],
                    "size": sizes[row_indices],
                    "reach": np.concatenate(max_match_sizes),
                }
            )
