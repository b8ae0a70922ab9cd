"""Trip quarantine and impact analysis, to help decide whether to filter on the quality rules."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, size, split, when

from farelake.functions import exact
from farelake.operators.conform import require_columns
from farelake.periods import PERIOD
from farelake.quality.rules import (
    RULE_INPUT_COLUMNS,
    TRIP_RULES,
    Rules,
    failed_rules,
    fails_any_rule,
)
from farelake.sources.parquet import replace_folder
from farelake.sources.storage import join

ACCEPTED, QUARANTINED = "accepted", "quarantined"


class ScreeningResult(NamedTuple):
    """The stored accepted and quarantined trips. Each input row appears in exactly one of the two."""

    accepted: DataFrame
    quarantine: DataFrame


def screen_trips(
    trips: DataFrame, output_dir: str, rules: Rules = TRIP_RULES
) -> ScreeningResult:
    """Write trips that pass every rule as accepted, and quarantine the rest with `failed_rules` and `failed_count`.

    The tables are `<output_dir>/screened_trips/verdict=accepted` and `.../verdict=quarantined`, each partitioned by
    period. A single write produces both, so they need one scan, stay consistent, and are overwritten together.
    """
    require_columns(trips.columns, RULE_INPUT_COLUMNS, "screened_trips")
    has_failures = col("failed_rules") != ""
    flagged_trips = trips.withColumn("failed_rules", failed_rules(rules)).withColumns(
        {
            "failed_count": when(
                has_failures, size(split("failed_rules", ","))
            ).otherwise(0),
            "verdict": when(has_failures, QUARANTINED).otherwise(ACCEPTED),
        }
    )
    stored_trips = replace_folder(
        flagged_trips, join(output_dir, "screened_trips"), "verdict", *PERIOD
    )
    return ScreeningResult(
        stored_trips.filter(col("verdict") == ACCEPTED).select(*trips.columns),
        stored_trips.filter(col("verdict") == QUARANTINED).select(
            *trips.columns, "failed_rules", "failed_count"
        ),
    )


def rule_overlaps(trips: DataFrame) -> DataFrame:
    """Compute the trip count and revenue per period and combination of failed rules.

    The quality report counts a trip once per failed rule. Here each trip is counted only once, so the result shows
    what enforcing any subset of the rules would filter out.
    """
    return (
        trips.filter(fails_any_rule())
        .groupBy(*PERIOD, failed_rules().alias("failed_rules"))
        .agg(
            count("*").alias("total_trips"),
            exact.sum_state("total_amount").alias("total_revenue"),
        )
        .withColumn("total_revenue", exact.total("total_revenue", 2))
    )


def clean_vs_raw(trips: DataFrame) -> DataFrame:
    """Compare each period's KPIs over all trips (raw) and over trips that pass every rule (clean)."""
    partial_aggs = trips.groupBy(*PERIOD, fails_any_rule().alias("suspect")).agg(
        count("*").alias("trips"),
        exact.sum_state("total_amount").alias("amounts"),
        exact.sum_state("passenger_count").alias("passengers"),
    )
    sum_state_cols = ("amounts", "passengers")
    monthly_aggs = partial_aggs.groupBy(*PERIOD).agg(
        F.sum("trips").alias("raw_trips"),
        expr("sum(IF(suspect, 0, trips))").alias("clean_trips"),
        *[exact.add(name).alias(f"raw_{name}") for name in sum_state_cols],
        *[
            exact.add(f"IF(suspect, NULL, {name})").alias(f"clean_{name}")
            for name in sum_state_cols
        ],
    )
    prefixes = ("raw", "clean")
    return monthly_aggs.select(
        *PERIOD,
        "raw_trips",
        "clean_trips",
        *[
            exact.mean(f"{prefix}_amounts").alias(f"{prefix}_avg_amount")
            for prefix in prefixes
        ],
        *[
            exact.total(f"{prefix}_amounts").alias(f"{prefix}_revenue")
            for prefix in prefixes
        ],
        *[
            exact.mean(f"{prefix}_passengers").alias(f"{prefix}_avg_passengers")
            for prefix in prefixes
        ],
    )
