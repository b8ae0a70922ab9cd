"""Reconcile row counts and revenue across the stored layers to check for data loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from farelake.functions import exact
from farelake.lake import Lake
from farelake.operators.conform import union_all, union_with_schema_merge
from farelake.periods import PERIOD
from farelake.schemas import (
    GOLD_TRIPS,
    HOURLY_KPIS,
    MONTHLY_KPIS,
    QUALITY_REPORT,
    SILVER_TRIPS,
)


def rows_per_period(df: DataFrame, count_column: str = "row_count") -> DataFrame:
    """Count the rows in each period."""
    return df.groupBy(*PERIOD).agg(count("*").alias(count_column))


def gold_totals(lake: Lake) -> DataFrame:
    """Return the row count, trip count and revenue (where available) per gold dataset and period."""
    return union_all(
        [
            _aggregate_totals(
                GOLD_TRIPS.name, lake.gold(GOLD_TRIPS).read(), revenue="total_amount"
            ),
            _aggregate_totals(
                MONTHLY_KPIS.name,
                lake.gold(MONTHLY_KPIS).read(),
                trips="total_trips",
                revenue="total_revenue",
            ),
            _aggregate_totals(
                HOURLY_KPIS.name, lake.gold(HOURLY_KPIS).read(), trips="total_trips"
            ),
        ]
    )


def layer_totals(lake: Lake) -> DataFrame:
    """Return the row count and revenue (where available) per stored dataset and period."""
    return union_all(
        [
            _aggregate_totals("bronze", lake.bronze.read(), revenue="total_amount"),
            _aggregate_totals(
                SILVER_TRIPS.name, lake.silver.read(), revenue="total_amount"
            ),
            gold_totals(lake),
            _aggregate_totals(QUALITY_REPORT.name, lake.quality_report.read()),
        ]
    ).drop("total_trips")


def layers_by_period(lake: Lake) -> DataFrame:
    """Return one row per period with each layer's row count, the number of ingestion runs in gold, and KPI revenue."""
    gold_runs = (
        lake.gold(GOLD_TRIPS)
        .read()
        .groupBy(*PERIOD, "ingestion_run_id")
        .agg(count("*").alias("gold_rows"))
    )
    metrics = union_with_schema_merge(
        [
            rows_per_period(lake.bronze.read(), "bronze_rows"),
            rows_per_period(lake.silver.read(), "silver_rows"),
            gold_runs,
            rows_per_period(lake.quality_report.read(), "quality_rows"),
            lake.gold(MONTHLY_KPIS).read().select(*PERIOD, "total_revenue"),
        ]
    )
    count_columns = ("bronze_rows", "silver_rows", "gold_rows", "quality_rows")
    return metrics.groupBy(*PERIOD).agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns],
        count("ingestion_run_id").alias("run_ids"),
        F.round(F.sum("total_revenue"), 2).alias("total_revenue"),
    )


def trips_by_layer(lake: Lake) -> DataFrame:
    """Join `layers_by_period` with the trip counts from the monthly KPIs and the quality report."""
    kpi_counts = lake.gold(MONTHLY_KPIS).read().select(*PERIOD, "total_trips")
    quality_counts = (
        lake.quality_report.read()
        .groupBy(*PERIOD)
        .agg(F.max("total_records").alias("total_records"))
    )
    count_columns = (
        "bronze_rows",
        "silver_rows",
        "gold_rows",
        "total_trips",
        "total_records",
    )
    metrics = (
        layers_by_period(lake)
        .join(kpi_counts, list(PERIOD), "left")
        .join(quality_counts, list(PERIOD), "left")
    )
    return metrics.select(*PERIOD, *count_columns, "run_ids", "total_revenue")


def _aggregate_totals(
    dataset: str, df: DataFrame, trips: str | None = None, revenue: str | None = None
) -> DataFrame:
    revenue_aggs = [exact.sum_state(revenue).alias("amounts")] if revenue else []
    totals = df.groupBy(*PERIOD).agg(
        count("*").alias("row_count"),
        (F.sum(trips) if trips else count("*")).alias("total_trips"),
        *revenue_aggs,
    )
    total_revenue = exact.total("amounts", 2) if revenue else lit(None).cast("double")
    return totals.select(
        lit(dataset).alias("dataset"),
        *PERIOD,
        "row_count",
        "total_trips",
        total_revenue.alias("total_revenue"),
    )
