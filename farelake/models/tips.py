"""Predict tip probability for card trips using logistic regression on vendor, hour, location and distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from farelake.analytics.riders import has_recorded_tip
from farelake.analytics.zones import with_zone_details
from farelake.functions import clock
from farelake.models.additive import fit_effects, with_effects
from farelake.models.evaluation import Metrics, area_under_roc, store_figures
from farelake.operators.ranks import value_bucket
from farelake.schemas import VENDOR


def card_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a recorded tip amount and add the `tipped` label."""
    return trips.filter(has_recorded_tip()).withColumn("tipped", col("tip_amount") > 0)


def train(trips: DataFrame, zones: DataFrame, path: str) -> None:
    """Fit the model and save it to `path`."""
    train_df = with_zone_details(card_trips(trips), zones)
    fit_effects(train_df, _features(), col("tipped").cast("int"), path, logistic=True)


def predict(trips: DataFrame, zones: DataFrame, path: str) -> DataFrame:
    """Add `tip_probability`, which is never null. The tip and total amounts are not used as features."""
    scored = with_effects(with_zone_details(trips, zones), _features(), path)
    return scored.select(
        *trips.columns, expr("1 / (1 + exp(-effects)) AS tip_probability")
    )


def evaluate(scored: DataFrame, path: str) -> Metrics:
    """Report the area under the ROC curve."""
    return store_figures(
        scored.sparkSession,
        path,
        "evaluation",
        area_under_roc(scored, "tipped", "tip_probability"),
    )


def _features() -> dict[str, Column]:
    return {
        "vendor": col(VENDOR),
        "hour": clock.pickup_hour(),
        "distance": value_bucket("trip_distance", resolution=2).try_cast("int"),
        **{
            name: col(name)
            for name in ("pickup_borough", "pickup_area", "dropoff_borough")
        },
    }
