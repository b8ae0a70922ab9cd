"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from farelake.operators.joins import broadcast_if_small
from farelake.sources.scratch import Stage


def connected_components(links: DataFrame, stage: Stage) -> DataFrame:
    """Compute connected components from (`node`, `other`) edges, returning `node` and `component`.

    Each component is identified by its smallest node, which has no row of its own in the result.

    Each iteration attaches nodes to smaller ones without increasing the edge count, so the graph converges to a star
    forest in roughly log(longest path) iterations. Minima are aggregated and joined back, so no task has to collect
    all neighbours of a high-degree node.
    """
    edges = links.select(
        greatest("node", "other").alias("child"), least("node", "other").alias("parent")
    )
    while True:
        edges = stage(edges.filter("child != parent").distinct())
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        large_star = edges.join(
            _min_parents(edges).toDF("parent", "lowest"), "parent", "left"
        )
        large_star = large_star.select(
            "child", coalesce("lowest", "parent").alias("parent")
        )
        # Small-star step: keep each child's smallest parent and attach its other parents to that node.
        edges = large_star.join(_min_parents(large_star), "child").selectExpr(
            "if(parent = lowest, child, parent) AS child", "lowest AS parent"
        )


def _min_parents(edges: DataFrame) -> DataFrame:
    return broadcast_if_small(
        edges.groupBy("child").agg(F.min("parent").alias("lowest"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    nodes = edges.selectExpr("stack(2, child, true, parent, false) AS (node, is_child)")
    return (
        nodes.groupBy("node")
        .agg(expr("any(is_child) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .count()
        == 0
    )
