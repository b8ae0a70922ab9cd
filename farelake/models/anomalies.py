"""Anomaly scoring for trips whose values are individually valid but unlikely in combination.

Each *aspect* measures how frequent a value is within a peer group, e.g. a distance among trips on the same route.
Its surprisal is log2(count of the group's mode / count of the value), so the mode scores 0 and a value a thousand
times rarer scores about 10. Frequency counts assume no particular distribution, are robust to the anomalies
themselves, and avoid false positives on routes with few trips.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, log2

from farelake.functions import clock
from farelake.functions.text import quoted
from farelake.operators.joins import broadcast_if_small
from farelake.operators.ranks import value_bucket
from farelake.quality.rules import fails_any_rule
from farelake.schemas import CHARGES, DESTINATION, ORIGIN, VENDOR

# Aspect name -> (features that define the peer group, feature to score). An extreme value leaves a trip with no
# peers, so every measure used for grouping must also be scored in an aspect with large peer groups.
ASPECTS = {
    "distance_for_route": (("origin", "destination"), "miles"),
    "tolls_for_route": (("origin", "destination"), "tolls"),
    "hour_for_zone": (("origin",), "day_part"),
    "distance_for_ride": (("minutes", "fare"), "miles"),
    "duration_for_distance": (("miles", "day_part"), "minutes"),
    "fare_for_ride": (("miles", "minutes", "rate"), "fare"),
    "tip_for_fare": (("fare", "payment"), "tip"),
    "total_for_charges": (("vendor",), "gap"),
}


def score_trips(trips: DataFrame) -> DataFrame:
    """Add `anomaly_score`, `main_reason` and `passes_rules`, which helps identify anomalies the quality rules miss.

    The score is the L2 norm of the surprisals, so one large deviation outweighs several small ones. Aspects with a
    null feature contribute 0. Uses two scans: one to count value frequencies and one to join them to the trips.
    """
    features_df = trips.withColumns(
        {f"trait_{name}": feature for name, feature in _feature_columns().items()}
    )
    surprisal_df = broadcast_if_small(_surprisal_scores(features_df))

    join_key_exprs = [
        f"{_cell(name, *peer_features, target_feature)} AS {name}_cell"
        for name, (peer_features, target_feature) in ASPECTS.items()
    ]
    scored_df = features_df.selectExpr(
        *map(quoted, trips.columns), *join_key_exprs
    ).withColumn("passes_rules", ~fails_any_rule())
    for name in ASPECTS:
        scored_df = scored_df.join(
            surprisal_df.toDF(f"{name}_cell", name), f"{name}_cell", "left"
        )
    sum_of_squares = " + ".join(f"coalesce({name} * {name}, 0)" for name in ASPECTS)
    reason_cases = " ".join(f"WHEN {name} THEN '{name}'" for name in ASPECTS)
    return scored_df.withColumn("greatest_surprise", greatest(*ASPECTS)).selectExpr(
        *map(quoted, trips.columns),
        f"sqrt({sum_of_squares}) AS anomaly_score",
        f"CASE greatest_surprise {reason_cases} END AS main_reason",
        "passes_rules",
    )


def _feature_columns() -> dict[str, Column]:
    total_charges = " + ".join(f"coalesce({charge}, 0)" for charge in CHARGES)
    return {
        "origin": col(ORIGIN),
        "destination": col(DESTINATION),
        "vendor": col(VENDOR),
        "payment": col("payment_type"),
        "rate": expr("coalesce(RatecodeID, 0)"),
        "day_part": expr(f"{clock.PICKUP_HOUR} div 3"),
        "miles": value_bucket("trip_distance", resolution=2),
        "minutes": value_bucket(clock.TRIP_MINUTES, resolution=2),
        "fare": value_bucket("fare_amount", resolution=2),
        "tip": value_bucket("tip_amount", resolution=1),
        "tolls": value_bucket("tolls_amount", resolution=1),
        "gap": value_bucket(f"total_amount - ({total_charges})", resolution=1),
    }


def _cell(aspect: str, *features: str) -> str:
    """Return SQL that hashes an aspect and its feature values into a key, so all aspects can share one lookup table."""
    return f"xxhash64({list(ASPECTS).index(aspect)}, {', '.join(f'trait_{feature}' for feature in features)})"


def _surprisal_scores(features_df: DataFrame) -> DataFrame:
    """Return each cell's surprisal, if positive. Cells with a null feature are excluded, so lookups never match them."""
    stack_args = []
    for name, (peer_features, target_feature) in ASPECTS.items():
        is_complete = " AND ".join(
            f"trait_{feature} IS NOT NULL"
            for feature in (*peer_features, target_feature)
        )
        stack_args += [
            _cell(name, *peer_features),
            _cell(name, *peer_features, target_feature),
            is_complete,
        ]
    counts_df = (
        features_df.selectExpr(
            f"stack({len(ASPECTS)}, {', '.join(stack_args)}) AS (peers, cell, complete)"
        )
        .filter("complete")
        .groupBy("peers", "cell")
        .count()
    )
    surprisal = log2(F.max("count").over(Window.partitionBy("peers")) / col("count"))
    return counts_df.select("cell", surprisal.alias("surprise")).filter("surprise > 0")
