"""Metrics for evaluating models on holdout data."""

import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, rint, try_divide

from farelake.sources import storage

log = logging.getLogger(__name__)

Metrics = dict[str, float | None]

_SCORE_STEPS = 100_000


def mean_absolute_errors(
    scored_df: DataFrame, label_column: str, **predictions: Column
) -> Metrics:
    """Return the mean absolute error of each prediction as `<name>_mae`."""
    errors = [
        avg(F.abs(prediction - col(label_column))).alias(f"{name}_mae")
        for name, prediction in predictions.items()
    ]
    return scored_df.agg(count("*").alias("rows"), *errors).first().asDict()


def mean_squared_errors(
    scored_df: DataFrame, label_column: str, **predictions: Column
) -> Metrics:
    """Return the mean squared error of each prediction as `<name>_mse`."""
    errors = [
        avg((prediction - col(label_column)) ** 2).alias(f"{name}_mse")
        for name, prediction in predictions.items()
    ]
    return scored_df.agg(count("*").alias("rows"), *errors).first().asDict()


def area_under_roc(
    scored_df: DataFrame, label_column: str, probability_column: str
) -> Metrics:
    """Return ROC AUC, the probability that a positive row outranks a negative one. Scores are rounded to five decimals."""
    buckets_df = scored_df.groupBy(
        rint(col(probability_column) * _SCORE_STEPS).alias("step")
    ).agg(
        count_if(label_column).cast("double").alias("positives"),
        count_if(~col(label_column)).alias("negatives"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("step")) - col("negatives") / 2
    )
    concordance_df = buckets_df.withColumn("wins", col("positives") * negatives_below)
    auc = try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives"))
    return concordance_df.agg(auc.alias("area_under_roc")).first().asDict()


def store_figures(
    spark: SparkSession, path: str, name: str, metrics: Metrics
) -> Metrics:
    """Log the metrics and write them to `<name>.json` in the model directory `path`."""
    log.info("%s of %s: %s", name, path, metrics)
    storage.write_text(spark, storage.join(path, f"{name}.json"), json.dumps(metrics))
    return metrics


def read_metrics(spark: SparkSession, path: str, name: str) -> Metrics:
    """Read metrics written by `store_figures`."""
    return json.loads(storage.read_text(spark, storage.join(path, f"{name}.json")))
