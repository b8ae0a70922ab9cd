"""Louvain community detection to find service areas: groups of zones within which trips tend to stay."""

from itertools import cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    row_number,
    struct,
)

from farelake.schemas import DESTINATION, ORIGIN, ROUTE
from farelake.sources.scratch import Stage, checkpoint, staging


def zone_communities(trips: DataFrame, min_gain: float = 1e-9) -> DataFrame:
    """Return each zone's inter-zone trip count, community ID (the lowest member zone ID) and community size.

    Passes alternate between moving individual zones and merging whole communities, until neither improves modularity
    by more than `min_gain`. Each pass applies a batch of moves using joins and aggregations over the edges.
    """
    pair_counts = (
        trips.filter(col(ORIGIN) != col(DESTINATION))
        .groupBy(
            least(*ROUTE).cast("bigint").alias("low"),
            greatest(*ROUTE).cast("bigint").alias("high"),
        )
        .count()
    )
    with staging(trips.sparkSession) as stage:
        edges = stage(
            pair_counts.selectExpr(
                "stack(2, low, high, high, low) AS (zone, peer_zone)", "count AS weight"
            )
        )
        total_weight = edges.agg(F.sum("weight")).first()[0] or 1
        members = stage(
            edges.groupBy("zone").agg(
                F.sum("weight").alias("degree"), col("zone").alias("community")
            )
        )

        stalled_passes = 0
        for node_col in cycle(("zone", "community")):
            new_members = _run_local_moving_pass(
                edges, members, node_col, total_weight, min_gain, stage
            )
            members, stalled_passes = (
                (members, stalled_passes + 1)
                if new_members is None
                else (new_members, 0)
            )
            if stalled_passes == 2:
                break

        communities = members.groupBy("community").agg(
            F.min("zone").alias("community_id"), count("*").alias("size")
        )
        return checkpoint(
            members.join(communities, "community").selectExpr(
                "zone AS location_id",
                "degree AS linked_trips",
                "community_id",
                "size AS community_zones",
            )
        )


def _run_local_moving_pass(
    zone_edges: DataFrame,
    members: DataFrame,
    node_col: str,
    total_weight: int,
    min_gain: float,
    stage: Stage,
) -> DataFrame | None:
    """Run one local-moving pass, treating each value of `node_col` (zone or community) as a node.

    Return the updated community assignments, or None if no move improves modularity by more than `min_gain`.
    """
    peers = members.toDF(*[f"peer_{name}" for name in members.columns])
    edges = zone_edges.join(members, "zone").join(peers, "peer_zone")
    edges = edges.selectExpr(
        f"{node_col} AS node",
        f"peer_{node_col} AS peer",
        "community",
        "peer_community",
        "weight",
    )
    volumes = members.groupBy(col("community").alias("target")).agg(
        F.sum("degree").alias("volume")
    )

    candidates = stage(
        _best_moves(edges, volumes, total_weight).filter(
            2 * col("gain") > min_gain * total_weight
        )
    )
    if candidates.isEmpty():
        return None
    moved = members.join(
        _select_safe_moves(edges, candidates, total_weight),
        col(node_col) == col("node"),
        "left",
    )
    return stage(
        moved.select(
            "zone", "degree", coalesce("target", "community").alias("community")
        )
    )


def _best_moves(edges: DataFrame, volumes: DataFrame, total_weight: int) -> DataFrame:
    """Return each node's best neighbouring community and the `gain` in edge weight over that expected by chance.

    Moves to a new singleton community are not considered. A node's observed-minus-expected edge weights sum to more
    than 0 across communities, so an existing community always scores higher.
    """
    own_volumes = volumes.toDF("community", "own_volume")
    node_window = Window.partitionBy("node")
    community_weights = (
        edges.groupBy("node", "community", col("peer_community").alias("target"))
        .agg(
            F.sum("weight").alias("weight"),
            expr("sum(if(node = peer, 0, weight)) AS tie"),
        )
        .withColumn("degree", F.sum("weight").over(node_window))
        .withColumn(
            "own_tie", F.sum(expr("if(target = community, tie, 0)")).over(node_window)
        )
        .filter("target != community")
    )
    gain = expr(
        f"tie - own_tie - degree / {total_weight} * (volume - own_volume + degree)"
    )
    return (
        community_weights.join(volumes, "target")
        .join(own_volumes, "community")
        .select(
            "node",
            "degree",
            col("community").alias("source"),
            "target",
            gain.alias("gain"),
        )
        .withColumn(
            "choice", row_number().over(node_window.orderBy(desc("gain"), "target"))
        )
        .filter("choice = 1")
        .drop("choice")
    )


def _select_safe_moves(
    edges: DataFrame, candidates: DataFrame, total_weight: int
) -> DataFrame:
    """Select candidate moves that are guaranteed to increase modularity when applied together.

    A move is kept if its gain stays positive whichever earlier candidates are applied. Candidates are ordered by gain
    per trip, so low-degree nodes move first and cluster around hubs. An earlier move reduces a later move's gain by
    separating two adjacent nodes, entering the same target community, or leaving the same source community.
    """
    candidates = candidates.withColumn(
        "turn", struct((-col("gain") / col("degree")).alias("urgency"), "node")
    )
    peer_moves = candidates.toDF(
        *["peer" if name == "node" else f"peer_{name}" for name in candidates.columns]
    )
    cut_penalties = (
        edges.join(candidates, "node")
        .join(peer_moves, "peer")
        .filter("peer_turn < turn")
        .groupBy("node")
        .agg(
            expr(
                "sum(weight * (int(target = peer_source) + int(source = peer_target))) AS parted"
            )
        )
    )
    inflow, outflow = (
        F.sum("degree").over(Window.partitionBy(key).orderBy("turn"))
        for key in ("target", "source")
    )
    volume_penalty = (
        col("degree") / total_weight * (inflow + outflow - 2 * col("degree"))
    )
    scored_moves = candidates.withColumn("crowding", volume_penalty).join(
        cut_penalties, "node", "left"
    )
    return scored_moves.filter("gain > crowding + coalesce(parted, 0)").select(
        "node", "target"
    )
