"""Run the models on a directory of consolidated tables. Models are saved under `root` (default: a scratch directory).

Files before `holdout` form the training set; files from `holdout` onwards form the test set.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.lake import Lake
from farelake.models import (
    anomalies,
    demand,
    durations,
    fares,
    passengers,
    rhythms,
    tips,
)
from farelake.periods import PERIOD, Period
from farelake.schemas import PICKUP, ROUTE, TRIP_KEY, VENDOR
from farelake.sources.scratch import checkpoint
from farelake.sources.tables import (
    TRIPS,
    files_before,
    read_table,
    read_trips,
    read_zones,
    with_period,
)

HOLDOUT = Period(2023, 5)


def fare_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    holdout: Period = HOLDOUT,
) -> DataFrame:
    """Train the fare model and return the predicted and billed fares for the holdout trips."""
    path = Lake.at(spark, root).model("fares")
    train_df, test_df = _train_test_split(spark, data_dir, holdout)
    fares.train(train_df, path)
    scored_df = fares.predict(test_df, path)
    fares.evaluate(scored_df, path)
    return scored_df.select(
        *TRIP_KEY, fares.RATE, "trip_distance", "fare_amount", "predicted_fare"
    )


def duration_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    holdout: Period = HOLDOUT,
) -> DataFrame:
    """Train the duration model and return the predicted and actual minutes for the holdout trips."""
    path = Lake.at(spark, root).model("durations")
    zones = read_zones(spark, data_dir)
    train_df, test_df = _train_test_split(spark, data_dir, holdout)
    durations.train(train_df, zones, path)
    scored_df = durations.predict(durations.plausible_durations(test_df), zones, path)
    durations.evaluate(scored_df, path)
    return scored_df.select(
        VENDOR, PICKUP, *ROUTE, durations.MINUTES, "predicted_minutes"
    )


def tip_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    holdout: Period = HOLDOUT,
) -> DataFrame:
    """Train the tip model and return the tip probability for each holdout trip paid by card."""
    path = Lake.at(spark, root).model("tips")
    zones = read_zones(spark, data_dir)
    train_df, test_df = _train_test_split(spark, data_dir, holdout)
    tips.train(train_df, zones, path)
    scored_df = tips.predict(tips.card_trips(test_df), zones, path)
    tips.evaluate(scored_df, path)
    return scored_df.select(
        *TRIP_KEY, "trip_distance", "fare_amount", "tipped", "tip_probability"
    )


def passenger_count_imputation(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    holdout: Period = HOLDOUT,
) -> DataFrame:
    """Train the passenger count model and impute missing and invalid counts across all trips."""
    path = Lake.at(spark, root).model("passengers")
    zones = read_zones(spark, data_dir)
    passengers.train(
        read_trips(spark, data_dir, files=files_before(holdout)), zones, path
    )
    return passengers.impute(
        read_trips(spark, data_dir).select(
            *PERIOD, *TRIP_KEY, passengers.PASSENGER_COUNT
        ),
        zones,
        path,
    )


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    history_start: date = date(2023, 1, 1),
    week_start: date = date(2023, 6, 1),
) -> DataFrame:
    """Return one week of forecast and actual pickups per zone and hour."""
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    forecast_df = checkpoint(
        demand.forecast_week(trips, zones, history_start, week_start)
    )
    demand.evaluate(forecast_df, Lake.at(spark, root).model("demand"))
    return forecast_df


def zone_profile_clusters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Group the zones into four clusters by their hourly pickup profile."""
    profiles_df = rhythms.build_zone_profiles(read_trips(spark, data_dir))
    return rhythms.cluster_zones(profiles_df, Lake.at(spark, root).model("rhythms"))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip for inconsistencies between its route, time, distance, duration and charges."""
    output_columns = (
        *PERIOD,
        *TRIP_KEY,
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "tolls_amount",
        "total_amount",
    )
    scored_df = anomalies.score_trips(read_trips(spark, data_dir))
    return scored_df.select(
        *output_columns, "anomaly_score", "main_reason", "passes_rules"
    )


def _train_test_split(
    spark: SparkSession, data_dir: str, holdout: Period
) -> tuple[DataFrame, DataFrame]:
    trips = read_table(spark, data_dir, TRIPS)
    is_train = files_before(holdout)
    return with_period(trips.filter(is_train)), with_period(trips.filter(~is_train))
