"""Tests that evaluate the models on holdout months and edge-case rows."""

import math
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, expr, lit, sequence

from farelake.models import (
    additive,
    anomalies,
    demand,
    durations,
    fares,
    passengers,
    queries,
    rhythms,
    tips,
)
from farelake.models.cells import weighted_cells
from farelake.models.evaluation import read_metrics
from farelake.schemas import DROPOFF, PICKUP
from farelake.sources.tables import files_before, read_trips, read_zones
from tests.support import run_duckdb, make_df, make_trip, values, collect_tuples

pytestmark = pytest.mark.slow

TRAINING = "file_period < '2023-05'"
HELD_OUT = "file_period >= '2023-05'"
DURATION_IN_RANGE = "trip_seconds BETWEEN 1 AND 10800"
PLAUSIBLE_FARE = f"fare_amount > 0 AND trip_distance > 0 AND trip_distance <= 100 AND {DURATION_IN_RANGE}"
PLAUSIBLE_DURATION = (
    f"PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND {DURATION_IN_RANGE}"
)
VALID_CARD_PAYMENT = "payment_type = 1 AND fare_amount > 0 AND tip_amount >= 0"

UNSEEN_TRIP = make_trip(
    "1971-01-01 03:00",
    VendorID=77,
    PULocationID=-5,
    DOLocationID=10**12,
    RatecodeID=42,
    passenger_count=-1,
)


def query_scalar(data_dir: str, expression: str, *conditions: str):
    return run_duckdb(
        data_dir, f"SELECT {expression} FROM trips WHERE {' AND '.join(conditions)}"
    ).fetchall()[0][0]


def repeat_rows(df, times: int):
    return df.withColumn("copy", explode(sequence(lit(1), lit(times)))).drop("copy")


@pytest.mark.parametrize(
    ("query", "prediction", "conditions"),
    [
        (queries.fare_model, "predicted_fare", (HELD_OUT, PLAUSIBLE_FARE)),
        (queries.duration_model, "predicted_minutes", (HELD_OUT, PLAUSIBLE_DURATION)),
        (queries.tip_model, "tip_probability", (HELD_OUT, VALID_CARD_PAYMENT)),
        (queries.passenger_count_imputation, "filled_passengers", ("true",)),
        (queries.trip_anomaly_scores, "anomaly_score", ("true",)),
    ],
)
def test_edge_case_rows_get_finite_predictions(
    spark, awkward_dir, query, prediction, conditions
):
    predictions = values(query(spark, awkward_dir), prediction)

    assert len(predictions) == query_scalar(awkward_dir, "count(*)", *conditions)
    assert all(map(math.isfinite, predictions))


def test_fare_model_beats_median_baseline_on_holdout(spark, lake, sample_dir):
    scored_pdf = queries.fare_model(spark, sample_dir, lake.root).toPandas()

    model_mae = (scored_pdf.predicted_fare - scored_pdf.fare_amount).abs().mean()
    baseline_mae = (
        (
            query_scalar(sample_dir, "median(fare_amount)", TRAINING, PLAUSIBLE_FARE)
            - scored_pdf.fare_amount
        )
        .abs()
        .mean()
    )
    assert model_mae < 0.1 * baseline_mae
    metrics = read_metrics(spark, lake.model("fares"), "evaluation")
    assert metrics == pytest.approx(
        {"rows": len(scored_pdf), "model_mae": model_mae, "baseline_mae": baseline_mae},
        rel=0.01,
    )


def test_fare_model_recovers_tariffs_despite_outliers(spark, tmp_path):
    distance_duration_pairs = [
        (miles, minutes) for miles in range(1, 12) for minutes in range(5, 50, 4)
    ]
    metered_trips = [
        make_trip(minutes=t, trip_distance=d, fare_amount=3 + 2.5 * d + 0.5 * t)
        for d, t in distance_duration_pairs
    ]
    flat_fare_trips = [make_trip(RatecodeID=None, fare_amount=70.0)] * 27 + [
        make_trip(RatecodeID=5, fare_amount=60.0)
    ]
    outliers = [
        make_trip(fare_amount=amount) for amount in (900.0, 1e9, math.inf, math.nan)
    ]
    fares.train(
        make_df(spark, metered_trips + flat_fare_trips + outliers), str(tmp_path)
    )

    input_df = make_df(
        spark,
        [
            make_trip(minutes=10, trip_distance=4.0),
            make_trip(RatecodeID=None),
            make_trip(RatecodeID=5),
            UNSEEN_TRIP,
        ],
    )
    predictions = dict(
        values(fares.predict(input_df, str(tmp_path)), "RatecodeID", "predicted_fare")
    )

    metered_tariff_df = spark.read.parquet(str(tmp_path / "tariffs")).where(
        "RatecodeID = 1"
    )
    assert values(metered_tariff_df, "base_fare", "per_mile", "per_minute")[
        0
    ] == pytest.approx((3, 2.5, 0.5), abs=0.01)
    fallback_fare = predictions[42]
    assert 15 < fallback_fare < 70
    assert predictions[1] == pytest.approx(18.0, abs=1.0)
    assert (predictions[None], predictions[5]) == pytest.approx(
        (0.9 * 70 + 0.1 * fallback_fare, 0.25 * 60 + 0.75 * fallback_fare)
    )


def test_duration_model_beats_median_baseline_and_predicts_without_dropoff_time(
    spark, lake, sample_dir
):
    scored_pdf = queries.duration_model(spark, sample_dir, lake.root).toPandas()

    actual_minutes = scored_pdf.trip_duration_minutes
    baseline_mae = (
        (
            query_scalar(
                sample_dir, "median(trip_seconds / 60)", TRAINING, PLAUSIBLE_DURATION
            )
            - actual_minutes
        )
        .abs()
        .mean()
    )
    assert (
        scored_pdf.predicted_minutes - actual_minutes
    ).abs().mean() < 0.5 * baseline_mae
    metrics = read_metrics(spark, lake.model("durations"), "evaluation")
    assert metrics["baseline_mae"] == pytest.approx(baseline_mae, rel=0.01)
    in_progress_df = make_df(spark, [UNSEEN_TRIP]).select(
        PICKUP, "PULocationID", "DOLocationID"
    )
    predictions_df = durations.predict(
        in_progress_df, read_zones(spark, sample_dir), lake.model("durations")
    )
    assert 1 < predictions_df.first().predicted_minutes < 180


def test_tip_model_meets_auc_threshold_and_is_calibrated(spark, lake, sample_dir):
    scored_pdf = queries.tip_model(spark, sample_dir, lake.root).toPandas()

    tipped_count = scored_pdf.tipped.sum()
    auc = (
        scored_pdf.tip_probability.rank()[scored_pdf.tipped].mean()
        - (tipped_count + 1) / 2
    ) / (len(scored_pdf) - tipped_count)
    assert auc > 0.69
    assert scored_pdf.tip_probability.mean() == pytest.approx(
        scored_pdf.tipped.mean(), abs=0.02
    )
    assert read_metrics(spark, lake.model("tips"), "evaluation")[
        "area_under_roc"
    ] == pytest.approx(auc, abs=1e-3)
    unlabeled_df = make_df(spark, [UNSEEN_TRIP, {}]).drop("tip_amount", "total_amount")
    probabilities = values(
        tips.predict(unlabeled_df, read_zones(spark, sample_dir), lake.model("tips")),
        "tip_probability",
    )
    assert all(0 < probability < 1 for probability in probabilities)


def test_imputation_beats_mean_baseline_and_preserves_reported_counts(
    spark, lake, sample_dir
):
    result_df = queries.passenger_count_imputation(spark, sample_dir, lake.root)
    pdf = result_df.toPandas()

    assert (pdf.imputed == ~(pdf.passenger_count > 0)).all()
    assert (
        pdf.filled_passengers
        == pdf.expected_passengers.where(pdf.imputed, pdf.passenger_count)
    ).all()
    assert pdf.expected_passengers.between(
        1, query_scalar(sample_dir, "max(passenger_count)", TRAINING)
    ).all()
    metrics = passengers.evaluate(
        result_df.where("reference_month IN ('05', '06')"), lake.model("passengers")
    )
    assert metrics["model_mse"] < 0.93 * metrics["baseline_mse"]


def test_models_train_on_identical_rows_and_reject_empty_input(
    spark, awkward_dir, tmp_path
):
    zones_df = read_zones(spark, awkward_dir)
    model_path = str(tmp_path)
    train_df = make_df(spark, [make_trip(tip_amount=1.0)] * 2)

    passengers.train(train_df, zones_df, model_path)
    assert values(
        passengers.impute(make_df(spark, [UNSEEN_TRIP]), zones_df, model_path),
        "filled_passengers",
    ) == [2.0]
    tips.train(train_df, zones_df, model_path)
    assert tips.predict(train_df, zones_df, model_path).first().tip_probability > 0.9
    durations.train(train_df, zones_df, model_path)
    assert durations.predict(
        train_df, zones_df, model_path
    ).first().predicted_minutes == pytest.approx(20)

    with pytest.raises(ValueError, match="no rows to learn"):
        tips.train(train_df.limit(0), zones_df, model_path)
    with pytest.raises(ValueError, match="no rows to learn"):
        fares.train(train_df.limit(0), model_path)


def test_forecast_beats_hourly_mean_baseline_without_data_leakage(
    spark, lake, sample_dir
):
    forecast_df = queries.zone_demand_forecast(spark, sample_dir, lake.root)

    metrics = read_metrics(spark, lake.model("demand"), "evaluation")
    assert metrics["forecast_mse"] < 0.95 * metrics["baseline_mse"]
    history_df = read_trips(spark, sample_dir).where(
        f"{PICKUP} < TIMESTAMP_NTZ '2023-06-01'"
    )
    history_only_forecast_df = demand.forecast_week(
        history_df, read_zones(spark, sample_dir), date(2023, 1, 1), date(2023, 6, 1)
    )
    assert values(history_only_forecast_df, "forecast_trips") == pytest.approx(
        values(forecast_df, "forecast_trips")
    )
    assert values(history_only_forecast_df, "forecast_trips")[0] >= 0


def test_forecast_beats_baseline_by_wider_margin_with_long_history(
    spark, lake, sample_dir
):
    queries.zone_demand_forecast(
        spark, str(Path(sample_dir).with_name("sf0.1")), lake.root
    )

    metrics = read_metrics(spark, lake.model("demand"), "evaluation")
    assert metrics["forecast_mse"] < 0.65 * metrics["baseline_mse"]


@pytest.mark.parametrize("days_apart", [1, 7], ids=["daily", "weekly"])
def test_forecast_tracks_demand_for_zone_with_five_weeks_of_history(
    spark, sample_dir, days_apart
):
    days = [
        date(2023, 6, 1) - timedelta(offset)
        for offset in range(days_apart, 36, days_apart)
    ]
    peak_trips_df = make_df(
        spark, [make_trip(f"{day} 08:15", PULocationID=999) for day in days]
    )
    trips_df = read_trips(spark, sample_dir).union(repeat_rows(peak_trips_df, 1000))
    zones_df = (
        read_zones(spark, sample_dir).select("LocationID").union(spark.range(999, 1000))
    )

    forecast_df = demand.forecast_week(
        trips_df, zones_df, date(2023, 1, 1), date(2023, 6, 1)
    )

    first_peak_df = forecast_df.where(
        "LocationID = 999 AND hour_start = TIMESTAMP_NTZ '2023-06-01 08:00'"
    )
    assert first_peak_df.first().forecast_trips == pytest.approx(1000, rel=0.2)


def test_training_weights_equal_trip_counts(spark):
    cells_df = weighted_cells(
        spark.range(1, 5).selectExpr("bigint(pow(100, id)) AS trips")
    )

    assert values(cells_df, "weight") == values(cells_df, "trips")


def test_additive_model_fits_each_level_of_high_cardinality_feature(spark, tmp_path):
    df = spark.range(5000).withColumn("target", col("id") % 7)
    features = {"level": col("id")}

    additive.fit_effects(df, features, col("target"), str(tmp_path))

    assert (
        additive.with_effects(df, features, str(tmp_path))
        .where("abs(effects - target) > 0.01")
        .isEmpty()
    )


def test_tip_model_stays_calibrated_when_ten_percent_of_rows_are_identical(
    spark, sample_dir, tmp_path
):
    zones_df = read_zones(spark, sample_dir)
    model_path = str(tmp_path)
    # Synthetic fault: a single record duplicated many times.
    duplicate_df = make_df(
        spark, [make_trip("2023-01-20 08:00", VendorID=2, tip_amount=0.0)]
    )
    train_filter = files_before(queries.HOLDOUT)
    train_df, holdout_df = (
        df.union(repeat_rows(duplicate_df, df.count() // 9))
        for df in (
            read_trips(spark, sample_dir, files=file_filter)
            for file_filter in (train_filter, ~train_filter)
        )
    )

    tips.train(train_df, zones_df, model_path)

    scored_pdf = tips.predict(
        tips.card_trips(holdout_df), zones_df, model_path
    ).toPandas()
    assert scored_pdf.tip_probability.mean() == pytest.approx(
        scored_pdf.tipped.mean(), abs=0.03
    )


def test_forecast_reproduces_constant_weekly_seasonality(spark):
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(45)]
    trips_df = make_df(
        spark,
        [make_trip(f"{day} 08:15") for day in days for _ in range(day.isoweekday())],
    )
    zones_df = spark.createDataFrame([(1,), (2,)], "LocationID long")

    forecast_pdf = demand.forecast_week(
        trips_df, zones_df, days[0], days[38]
    ).toPandas()

    assert len(forecast_pdf) == 2 * 168
    assert forecast_pdf.actual_trips.sum() == 28
    assert forecast_pdf.forecast_trips.tolist() == pytest.approx(
        forecast_pdf.actual_trips.tolist()
    )


def test_zone_clusters_converge_and_explain_most_variance(spark, lake, sample_dir):
    hours_by_zone = run_duckdb(
        sample_dir,
        "SELECT PULocationID, list(pickup_hour) FROM trips WHERE PULocationID + pickup_hour IS NOT NULL "
        "GROUP BY ALL HAVING count(*) >= 50",
    ).order("PULocationID")
    hourly_counts = np.array(
        [np.bincount(row[1], minlength=24) for row in hours_by_zone.fetchall()]
    )
    profiles = hourly_counts / hourly_counts.sum(axis=1, keepdims=True)

    result = values(queries.zone_profile_clusters(spark, sample_dir, lake.root))
    zone_ids, trip_counts, peak_hours, labels, distances = map(np.array, zip(*result))

    centroids = {label: profiles[labels == label].mean(axis=0) for label in labels}
    assert sorted(centroids) == sorted(
        zone_ids[labels == label].min() for label in centroids
    )
    assert len(centroids) == 4
    assert (trip_counts.tolist(), peak_hours.tolist()) == (
        hourly_counts.sum(axis=1).tolist(),
        hourly_counts.argmax(axis=1).tolist(),
    )
    assert distances == pytest.approx(
        [
            min(math.dist(row, centroid) for centroid in centroids.values())
            for row in profiles
        ]
    )
    assert (distances**2).sum() <= 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    stored_centroids_df = spark.read.parquet(f"{lake.model('rhythms')}/centres")
    for label, centroid in collect_tuples(
        stored_centroids_df.select("cluster_id", "centre")
    ):
        assert centroid == pytest.approx(centroids[label])


@pytest.mark.parametrize(
    "hours",
    [[], [8], [8, 8, 20], [8] * 30 + [1, 2, 3]],
    ids=lambda hours: f"{len(hours)} zones",
)
def test_cluster_count_equals_distinct_profile_count_up_to_four(spark, tmp_path, hours):
    trips_df = make_df(
        spark,
        [
            make_trip(f"2023-01-01 {hour:02d}:00", PULocationID=zone)
            for zone, hour in enumerate(hours)
        ],
    )

    result_df = rhythms.cluster_zones(
        rhythms.build_zone_profiles(trips_df, min_trips=1), str(tmp_path)
    )

    assert values(result_df, "PULocationID", "cluster_id") == list(
        enumerate(map(hours.index, hours))
    )


def test_clustering_raises_when_not_converged(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(rhythms, "_MAX_ITERATIONS", 1)

    with pytest.raises(ValueError, match="did not settle"):
        rhythms.cluster_zones(
            rhythms.build_zone_profiles(read_trips(spark, sample_dir)),
            str(tmp_path),
            starts=1,
        )


def test_injected_anomalies_that_pass_quality_rules_score_highest(spark, sample_dir):
    trips_df = read_trips(spark, sample_dir).withColumn(
        "fault", lit(None).cast("string")
    )
    short_card_trips_df = trips_df.where(
        "payment_type = 1 AND RatecodeID = 1 AND trip_distance BETWEEN 1 AND 3"
    )
    normal_df = short_card_trips_df.sample(0.002, seed=1)
    # Synthetic faults, keyed by the expected anomaly reason.
    faults = {
        "fare_for_ride": {
            "fare_amount": col("fare_amount") + 300,
            "total_amount": col("total_amount") + 300,
        },
        "tip_for_fare": {
            "tip_amount": col("tip_amount") + 200,
            "total_amount": col("total_amount") + 200,
        },
        "total_for_charges": {"total_amount": col("total_amount") + 5000},
        "distance_for_ride": {"trip_distance": col("trip_distance") * 1000},
        "duration_for_distance": {DROPOFF: col(DROPOFF) + expr("INTERVAL 5 HOURS")},
    }
    for name, overrides in faults.items():
        trips_df = trips_df.union(
            normal_df.withColumns(overrides | {"fault": lit(name)})
        )

    scored_pdf = anomalies.score_trips(trips_df).where("passes_rules").toPandas()

    injected_pdf = scored_pdf[scored_pdf.fault.notna()]
    assert len(injected_pdf) > 50
    assert (
        injected_pdf.anomaly_score > scored_pdf.anomaly_score.quantile(0.95)
    ).mean() > 0.9
    assert (injected_pdf.main_reason == injected_pdf.fault).mean() > 0.9


def test_misreported_trips_in_inspection_data_score_highest(spark, sample_dir):
    inspections_df = read_trips(
        spark, str(Path(sample_dir).with_name("sf0.1")), "yellow_inspections"
    )

    scored_pdf = anomalies.score_trips(inspections_df).toPandas()

    duration_seconds = (scored_pdf[DROPOFF] - scored_pdf[PICKUP]).dt.total_seconds()
    is_misreported = (
        (np.log(scored_pdf.trip_distance / scored_pdf.logged_miles).abs() > 0.3)
        | ((duration_seconds - scored_pdf.logged_seconds).abs() > 60)
        | ((scored_pdf.total_amount - scored_pdf.receipt_total).abs() > 0.5)
    )
    assert (
        scored_pdf.anomaly_score.rank()[is_misreported].mean()
        - (is_misreported.sum() + 1) / 2
    ) / (~is_misreported).sum() > 0.9
    assert (
        is_misreported[
            scored_pdf.anomaly_score > scored_pdf.anomaly_score.quantile(0.98)
        ].mean()
        > 0.85
    )
