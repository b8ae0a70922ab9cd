"""K-means clustering of zones by hourly pickup profile, e.g. into morning, evening and night zones."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    expr,
    lit,
    sqrt,
    zip_with,
)

from farelake.functions import clock
from farelake.schemas import ORIGIN
from farelake.session import run_concurrently
from farelake.sources.parquet import replace_folder
from farelake.sources.scratch import checkpoint
from farelake.sources.storage import join

_HOURS = range(24)
_MAX_ITERATIONS = 1000


def build_zone_profiles(trips: DataFrame, min_trips: int = 50) -> DataFrame:
    """Return the pickup count, 24 hourly shares and peak hour for each zone with at least `min_trips` pickups."""
    hourly_counts_df = (
        trips.groupBy(ORIGIN, clock.pickup_hour().alias("hour")).count().dropna()
    )
    shares_sql = ", ".join(
        f"sum(IF(hour = {hour}, count, 0)) / sum(count)" for hour in _HOURS
    )
    return (
        hourly_counts_df.groupBy(ORIGIN)
        .agg(
            F.sum("count").alias("total_trips"),
            expr(f"array({shares_sql})").alias("profile"),
        )
        .filter(col("total_trips") >= min_trips)
        .withColumn(
            "peak_hour",
            (array_position("profile", array_max("profile")) - 1).cast("int"),
        )
    )


def cluster_zones(
    profiles_df: DataFrame, path: str, num_clusters: int = 4, starts: int = 4
) -> DataFrame:
    """Assign each zone a `cluster_id` (the cluster's lowest zone ID) and `centre_distance`; save centroids to `path`.

    K-means runs until the assignments converge. It is sensitive to initialisation, so the best of `starts` runs is kept.
    """
    features_df = checkpoint(profiles_df.sortWithinPartitions(ORIGIN)).withColumn(
        "features", array_to_vector(col("profile"))
    )
    num_clusters = min(num_clusters, features_df.select("profile").distinct().count())

    def fit_kmeans(seed: int):
        model = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=num_clusters,
            tol=0.0,
            maxIter=_MAX_ITERATIONS,
        ).fit(features_df)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise ValueError(
                f"The zones did not settle into clusters within {_MAX_ITERATIONS} iterations"
            )
        return model

    if num_clusters > 1:
        models = run_concurrently(profiles_df.sparkSession, fit_kmeans, range(starts))
        assignments_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features_df)
    else:
        assignments_df = features_df.withColumn("prediction", lit(0))

    centroids_df = assignments_df.groupBy("prediction").agg(
        F.min(ORIGIN).alias("cluster_id"),
        expr(f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})").alias(
            "centre"
        ),
    )
    saved_centroids_df = replace_folder(centroids_df, join(path, "centres"))
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments_df.join(saved_centroids_df, "prediction").select(
        ORIGIN,
        "total_trips",
        "peak_hour",
        "cluster_id",
        distance.alias("centre_distance"),
    )
