"""Impute missing and invalid passenger counts with the expected count for the trip's time and areas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, greatest, least, lit, when

from farelake.analytics.zones import with_zone_details
from farelake.functions import clock
from farelake.models.additive import fit_effects, with_effects
from farelake.models.evaluation import (
    Metrics,
    mean_squared_errors,
    read_metrics,
    store_figures,
)

PASSENGER_COUNT = "passenger_count"


def train(trips: DataFrame, zones: DataFrame, path: str) -> None:
    """Fit the model on trips with a positive, finite passenger count and save it to `path`."""
    valid_df = trips.filter(
        (col(PASSENGER_COUNT) > 0) & (col(PASSENGER_COUNT) < float("inf"))
    )
    fit_effects(
        with_zone_details(valid_df, zones), _features(), col(PASSENGER_COUNT), path
    )
    stats_df = valid_df.agg(
        F.min(PASSENGER_COUNT).alias("fewest"),
        F.max(PASSENGER_COUNT).alias("most"),
        avg(PASSENGER_COUNT).alias("mean"),
    )
    store_figures(trips.sparkSession, path, "training", stats_df.first().asDict())


def impute(trips: DataFrame, zones: DataFrame, path: str) -> DataFrame:
    """Add an `imputed` flag, `expected_passengers` and `filled_passengers`, leaving the reported count unchanged."""
    stats = read_metrics(trips.sparkSession, path, "training")
    estimated_df = with_effects(
        with_zone_details(trips, zones), _features(), path
    ).select(
        *trips.columns,
        coalesce(col(PASSENGER_COUNT) <= 0, lit(True)).alias("imputed"),
        least(greatest("effects", lit(stats["fewest"])), lit(stats["most"])).alias(
            "expected_passengers"
        ),
    )
    filled_count = when(col("imputed"), col("expected_passengers")).otherwise(
        col(PASSENGER_COUNT)
    )
    return estimated_df.withColumn("filled_passengers", filled_count)


def evaluate(imputed: DataFrame, path: str) -> Metrics:
    """Report the MSE of the model and of a training-mean baseline, on trips with a valid reported count."""
    mean = read_metrics(imputed.sparkSession, path, "training")["mean"]
    reported_df = imputed.filter(~col("imputed"))
    errors = mean_squared_errors(
        reported_df,
        PASSENGER_COUNT,
        model=col("expected_passengers"),
        baseline=lit(mean),
    )
    return store_figures(imputed.sparkSession, path, "evaluation", errors)


def _features() -> dict[str, Column]:
    return {
        "hour": clock.pickup_hour(),
        "weekend": clock.picked_up_on_weekend(),
        "pickup_area": col("pickup_area"),
        "dropoff_area": col("dropoff_area"),
    }
