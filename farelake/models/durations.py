"""Predict trip duration from the features available at pickup.

Log duration is modelled as the sum of hour and borough effects, plus a correction for the zone pair. The correction
is shrunk towards 0 for pairs with few trips, so an unseen route falls back to the borough-level estimate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    when,
)

from farelake.analytics.zones import with_zone_details
from farelake.functions import clock
from farelake.functions.routes import has_route
from farelake.models.additive import fit_effects, with_effects
from farelake.models.evaluation import (
    Metrics,
    mean_absolute_errors,
    read_metrics,
    store_figures,
)
from farelake.operators.joins import broadcast_if_small
from farelake.schemas import DESTINATION, ORIGIN, ROUTE
from farelake.sources.scratch import checkpoint
from farelake.sources.storage import join

MINUTES = "trip_duration_minutes"


def plausible_durations(trips: DataFrame) -> DataFrame:
    """Add `trip_duration_minutes` and keep trips with both zones and a positive duration of at most three hours."""
    durations_df = trips.withColumn(MINUTES, clock.trip_minutes())
    return durations_df.filter(has_route() & (col(MINUTES) > 0) & (col(MINUTES) <= 180))


def train(trips: DataFrame, zones: DataFrame, path: str) -> None:
    """Fit the effects and zone-pair corrections and save them to `path`."""
    spark = trips.sparkSession
    valid_df = plausible_durations(trips)
    cells = valid_df.withColumns(_time_of_week()).groupBy(*ROUTE, *_time_of_week())
    cells = checkpoint(
        with_zone_details(
            cells.agg(
                count("*").alias("trips"), avg(log(MINUTES)).alias("log_minutes")
            ),
            zones,
        )
    )
    fit_effects(cells, _features(), col("log_minutes"), path, trips=col("trips"))

    residual = col("log_minutes") - col("effects")
    correction = F.sum(residual * col("trips")) / (F.sum("trips") + 1)
    fitted_df = with_effects(cells, _features(), path).withColumns(_zone_pair())
    corrections_df = fitted_df.groupBy(*_zone_pair()).agg(
        correction.alias("correction")
    )
    corrections_df.write.mode("overwrite").parquet(join(path, "corrections"))
    median = valid_df.agg(percentile_approx(MINUTES, 0.5)).first()[0]
    store_figures(spark, path, "training", {"median_minutes": median})


def predict(trips: DataFrame, zones: DataFrame, path: str) -> DataFrame:
    """Add `predicted_minutes`. Uses only the pickup time and the two zones, so in-progress trips can be scored."""
    spark = trips.sparkSession
    corrections_df = broadcast_if_small(spark.read.parquet(join(path, "corrections")))
    log_minutes = col("effects") + coalesce("correction", lit(0.0))
    features_df = with_zone_details(trips, zones).withColumns(
        _time_of_week() | _zone_pair()
    )
    return (
        with_effects(features_df, _features(), path)
        .join(corrections_df, list(_zone_pair()), "left")
        .select(*trips.columns, exp(log_minutes).alias("predicted_minutes"))
    )


def evaluate(scored: DataFrame, path: str) -> Metrics:
    """Report the MAE of the model and of a baseline that predicts the median training duration."""
    median = read_metrics(scored.sparkSession, path, "training")["median_minutes"]
    errors = mean_absolute_errors(
        scored, MINUTES, model=col("predicted_minutes"), baseline=lit(median)
    )
    return store_figures(scored.sparkSession, path, "evaluation", errors)


def _time_of_week() -> dict[str, Column]:
    return {"weekend": clock.picked_up_on_weekend(), "hour": clock.pickup_hour()}


def _zone_pair() -> dict[str, Column]:
    """Return an undirected route key. Both directions have similar durations, so their trips are pooled."""
    return {"lower_zone": least(*ROUTE), "higher_zone": greatest(*ROUTE)}


def _features() -> dict[str, Column]:
    return {
        "weekday_hour": when(~col("weekend"), col("hour")),
        "weekend_hour": when(col("weekend"), col("hour")),
        "boroughs": concat("pickup_borough", lit(" to "), "dropoff_borough"),
        "areas": concat("pickup_area", lit(" to "), "dropoff_area"),
        "within_zone": col(ORIGIN) == col(DESTINATION),
    }
