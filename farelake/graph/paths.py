"""All-pairs shortest travel times between zones, including pairs with few direct trips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, shiftright

from farelake.analytics.zones import timed_routes
from farelake.operators.joins import broadcast_if_small
from farelake.operators.ranks import quantile_position, values_at_ranks
from farelake.schemas import DESTINATION, ORIGIN, ROUTE
from farelake.sources.scratch import checkpoint, checkpoint_and_measure

# Path cost packs seconds (high bits) and leg count (low bits) into one bigint, so `min` breaks ties by fewest legs.
_LEG_BITS = 20
_STEPS_PER_CHECKPOINT = 4


def observed_legs(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return the median duration in seconds for each inter-zone route with at least `min_trips` trips."""
    inter_zone = timed_routes(trips).filter(col(ORIGIN) != col(DESTINATION))
    medians = values_at_ranks(
        inter_zone,
        ROUTE,
        "seconds",
        {"direct_seconds": quantile_position(1, 2)},
        resolution=8,
    )
    return medians.filter(col("value_count") >= min_trips).select(
        col(ORIGIN).alias("from_zone"),
        col(DESTINATION).alias("to_zone"),
        "direct_seconds",
    )


def fastest_paths(legs: DataFrame) -> DataFrame:
    """Return the shortest travel time, its minimum leg count and the direct time for each connected zone pair.

    Runs Bellman-Ford from all zones at once, extending only the paths improved by the previous iteration. Paths stay
    partitioned by source zone, so several iterations run without a shuffle as long as `legs` can be broadcast.
    """
    legs = checkpoint(legs)
    paths = legs.select(
        "from_zone", "to_zone", (col("direct_seconds") * 2**_LEG_BITS + 1).alias("cost")
    )
    extensions = broadcast_if_small(_build_path_extensions(paths))
    leg_count = col("cost").bitwiseAND(2**_LEG_BITS - 1)

    path_length, has_updates = 1, True
    while has_updates:
        paths = paths.repartition(
            legs.sparkSession.sparkContext.defaultParallelism, "from_zone"
        )
        for _ in range(_STEPS_PER_CHECKPOINT):
            paths = (
                paths.withColumn("improved", leg_count == path_length)
                .join(extensions, ["to_zone", "improved"])
                .filter("next_zone != from_zone")
                .groupBy("from_zone", col("next_zone").alias("to_zone"))
                .agg(expr("min(cost + extra_cost) AS cost"))
            )
            path_length += 1
        paths, metrics = checkpoint_and_measure(
            paths, improved=count_if(leg_count == path_length)
        )
        has_updates = metrics["improved"] > 0

    return paths.join(legs, ["from_zone", "to_zone"], "left").select(
        "from_zone",
        "to_zone",
        shiftright("cost", _LEG_BITS).alias("total_seconds"),
        leg_count.cast("int").alias("legs"),
        "direct_seconds",
    )


def _build_path_extensions(edges: DataFrame) -> DataFrame:
    """Build extensions per `to_zone`: outgoing edges for `improved` paths and zero-cost self-loops for all paths."""
    outgoing_edges = edges.selectExpr(
        "from_zone AS to_zone",
        "true AS improved",
        "to_zone AS next_zone",
        "cost AS extra_cost",
    )
    self_loops = (
        edges.select("to_zone")
        .distinct()
        .selectExpr("to_zone", "explode(array(true, false))", "to_zone", "0L")
    )
    return outgoing_edges.union(self_loops)
