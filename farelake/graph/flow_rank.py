"""Weighted PageRank over zones: the long-run distribution of a cab's location over consecutive trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from farelake.functions.routes import has_route
from farelake.schemas import DESTINATION, ORIGIN
from farelake.sources.scratch import checkpoint, checkpoint_and_measure

_STEPS_PER_CHECKPOINT = 6


def flow_rank(
    trips: DataFrame, follow: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each zone's departures, arrivals and PageRank `score` (its stationary probability).

    `follow` is the damping factor: the probability that a cab takes a random outgoing trip from its zone. Otherwise,
    or if the zone has no departures, it teleports to a random zone. Power iteration stops when the relative L1 change
    in one step is at most `tolerance`.
    """
    if not 0 < follow < 1 or tolerance <= 0:
        raise ValueError(
            "The scores settle only if `follow` lies between 0 and 1 and `tolerance` is above 0"
        )
    routes = checkpoint(
        trips.filter(has_route())
        .groupBy(col(ORIGIN).alias("source"), col(DESTINATION).alias("target"))
        .count()
    )
    endpoints = routes.selectExpr(
        "stack(2, source, count, 0L, target, 0L, count) AS (source, departures, arrivals)"
    )
    zones, zone_stats = checkpoint_and_measure(
        endpoints.groupBy("source").agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        ),
        zones=count("*"),
    )
    transitions = checkpoint(_build_transitions(routes, zones, follow))

    # Normalise only at the end, since an error in the teleport mass scales all scores equally.
    scores = zones.select("source", lit(1.0).alias("score"))
    teleport_mass = 1 - follow
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            scores = _power_iteration_step(scores, transitions, teleport_mass)
        scores, sums = checkpoint_and_measure(
            scores,
            total=F.sum("score"),
            before=F.sum("before"),
            change=expr("sum(abs(score - before))"),
        )
        if sums["change"] <= tolerance * sums["total"]:
            break
        # Redistribute the mass lost at dangling nodes. Keeping the total stable makes convergence much faster.
        teleport_mass += (sums["before"] - sums["total"]) / zone_stats["zones"]

    return zones.join(scores, "source").select(
        col("source").alias("location_id"),
        "departures",
        "arrivals",
        (col("score") / sums["total"]).alias("score"),
    )


def _build_transitions(routes: DataFrame, zones: DataFrame, follow: float) -> DataFrame:
    """Build damped transition probabilities, adding zero-probability self-loops to retain zones with no arrivals."""
    probability = follow * col("count") / col("departures")
    transitions = routes.join(zones, "source").select(
        "source", "target", probability.alias("chance")
    )
    return transitions.union(zones.select("source", "source", lit(0.0)))


def _power_iteration_step(
    scores: DataFrame, transitions: DataFrame, teleport_mass: float
) -> DataFrame:
    # Scores are already partitioned by zone, so a shuffle hash join adds no stage, whereas a broadcast would.
    return (
        transitions.join(scores.hint("shuffle_hash"), "source")
        .groupBy(col("target").alias("source"))
        .agg(
            (expr("sum(chance * score)") + teleport_mass).alias("score"),
            expr("sum(score) FILTER (WHERE chance = 0)").alias("before"),
        )
    )
