"""Predict the expected fare of a trip, for auditing later fares.

A meter charges a base fare plus per-mile and per-minute rates, so the model fits one linear tariff per rate code.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    grouping,
    lit,
    percentile_approx,
)

from farelake.functions import clock
from farelake.models.cells import weighted_cells
from farelake.models.evaluation import (
    Metrics,
    mean_absolute_errors,
    read_metrics,
    store_figures,
)
from farelake.operators.joins import broadcast_if_small, join_null_safe
from farelake.operators.ranks import value_bucket
from farelake.sources.scratch import checkpoint
from farelake.sources.storage import join

RATE = "RatecodeID"

_TARIFF_COMPONENTS = ("base_fare", "per_mile", "per_minute")
# Each rate code's tariff is shrunk towards the global tariff, which is weighted as this many additional trips.
_PRIOR_TRIPS = 3
_RIDGE_PENALTY = 1e-4

# For each iteration, the residual at which a trip's weight is halved, as a multiple of the median fare.
_ERROR_SCALES = (5.0, 0.15)


def filter_plausible_fares(trips: DataFrame) -> DataFrame:
    """Keep trips with a positive fare, distance (up to 100 miles) and duration (up to three hours)."""
    miles = col("trip_distance")
    minutes = clock.trip_minutes()
    return trips.filter(
        (col("fare_amount") > 0)
        & (miles > 0)
        & (miles <= 100)
        & (minutes > 0)
        & (minutes <= 180)
    )


def train(trips: DataFrame, path: str) -> None:
    """Fit the tariffs and save them to `path`.

    Uses iteratively reweighted least squares to downweight outliers, so meter faults do not bias the fit.
    """
    fare = col("fare_amount")
    valid_df = filter_plausible_fares(trips).filter(fare < float("inf"))
    measures = {
        "miles": col("trip_distance"),
        "minutes": clock.trip_minutes(),
        "fare": fare,
    }
    cells_df = weighted_cells(
        valid_df.withColumns(measures)
        .groupBy(RATE, *[value_bucket(name, resolution=16) for name in measures])
        .agg(count("*").alias("trips"), *[avg(name).alias(name) for name in measures])
        .select(RATE, "trips", *measures)
    )
    median = valid_df.agg(percentile_approx(fare, 0.5)).first()[0]

    tariffs_df = _fit_fare_coefficients(
        cells_df.withColumn("predicted_fare", lit(median)), _ERROR_SCALES[0] * median
    )
    for scale in _ERROR_SCALES[1:]:
        tariffs_df = _fit_fare_coefficients(
            _with_predicted_fare(
                cells_df, checkpoint(tariffs_df), col("miles"), col("minutes")
            ),
            scale * median,
        )
    tariffs_df.write.mode("overwrite").parquet(join(path, "tariffs"))
    store_figures(trips.sparkSession, path, "training", {"median_fare": median})


def predict(trips: DataFrame, path: str) -> DataFrame:
    """Return the plausible trips with `predicted_fare`. Unseen rate codes fall back to the global tariff."""
    tariffs_df = trips.sparkSession.read.parquet(join(path, "tariffs"))
    return _with_predicted_fare(
        filter_plausible_fares(trips),
        tariffs_df,
        col("trip_distance"),
        clock.trip_minutes(),
    )


def evaluate(scored: DataFrame, path: str) -> Metrics:
    """Report the MAE of the model and of a baseline that predicts the median training fare."""
    median = read_metrics(scored.sparkSession, path, "training")["median_fare"]
    errors = mean_absolute_errors(
        scored, "fare_amount", model=col("predicted_fare"), baseline=lit(median)
    )
    return store_figures(scored.sparkSession, path, "evaluation", errors)


def _fit_fare_coefficients(cells_df: DataFrame, error_scale: float) -> DataFrame:
    """Fit weighted least squares per rate code and globally, solving in closed form from the weighted moments."""
    scaled_residual = (col("fare") - col("predicted_fare")) / error_scale
    measures = ("miles", "minutes", "fare")
    mean_sql = "try_divide(sum(weight * {}), sum(weight))".format
    moments = [f"{mean_sql(name)} AS {name}" for name in measures] + [
        f"{mean_sql(f'{a} * {b}')} - {mean_sql(a)} * {mean_sql(b)} + {_RIDGE_PENALTY if a == b else 0} AS {a}_{b}"
        for a, b in combinations_with_replacement(measures, 2)
    ]
    return (
        cells_df.withColumn(
            "weight", col("weight") / (1 + scaled_residual * scaled_residual)
        )
        .rollup(RATE)
        .agg(
            (grouping(RATE) == 1).alias("any_rate"),
            F.sum("trips").alias("trips"),
            *map(expr, moments),
        )
        .withColumn(
            "determinant",
            expr("miles_miles * minutes_minutes - miles_minutes * miles_minutes"),
        )
        .selectExpr(
            "any_rate",
            RATE,
            f"trips / (trips + {_PRIOR_TRIPS}) AS own_share",
            "(miles_fare * minutes_minutes - minutes_fare * miles_minutes) / determinant AS per_mile",
            "(minutes_fare * miles_miles - miles_fare * miles_minutes) / determinant AS per_minute",
            "fare - per_mile * miles - per_minute * minutes AS base_fare",
        )
    )


def _with_predicted_fare(
    rows: DataFrame, tariffs_df: DataFrame, miles: Column, minutes: Column
) -> DataFrame:
    global_tariff = tariffs_df.filter("any_rate").first()
    blended_columns = [
        (
            global_tariff[name] + col("own_share") * (col(name) - global_tariff[name])
        ).alias(name)
        for name in _TARIFF_COMPONENTS
    ]
    rate_tariffs_df = broadcast_if_small(
        tariffs_df.filter("NOT any_rate").select(RATE, *blended_columns)
    )
    base_fare, per_mile, per_minute = (
        coalesce(component, lit(global_tariff[component]))
        for component in _TARIFF_COMPONENTS
    )
    return (
        join_null_safe(rows, rate_tariffs_df, [RATE], "left")
        .withColumn(
            "predicted_fare", base_fare + per_mile * miles + per_minute * minutes
        )
        .drop(*_TARIFF_COMPONENTS)
    )
