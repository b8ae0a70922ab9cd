"""Incremental refresh: detect the months in which a layer is stale relative to bronze and rebuild only those.

Every row carries its bronze ingestion run ID. A month is therefore fresh in a layer if and only if its row counts per
run match bronze; republishing a month or appending late-arriving trips breaks that match. The KPIs and the quality
report are fresh if silver is fresh and they were built from its current files.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from farelake.functions.months import in_periods
from farelake.lake import Lake
from farelake.operators.conform import union_all
from farelake.periods import PERIOD, Period
from farelake.plans.bronze import ingest_month
from farelake.plans.gold import refresh_gold
from farelake.plans.provenance import get_fresh_periods
from farelake.plans.silver import transform_periods
from farelake.quality.report import check_periods
from farelake.quality.rules import TRIP_RULES, Rules
from farelake.schemas import (
    GOLD_TRIPS,
    HOURLY_KPIS,
    MONTHLY_KPIS,
    QUALITY_REPORT,
    YELLOW,
    Dataset,
)
from farelake.sources.lineage import new_run_id

log = logging.getLogger(__name__)


class CatchUpResult(NamedTuple):
    """The months ingested into bronze and the months rebuilt in silver and gold."""

    bronze: list[Period]
    silver: list[Period]
    gold: list[Period]


def check_freshness(lake: Lake) -> DataFrame:
    """Return monthly row counts per layer, with freshness flags for silver and for all of gold plus the quality report.

    Only the run ID column is scanned, which is very small on disk.
    """
    summaries_fresh = in_periods(
        set.intersection(*_get_fresh_summary_periods(lake).values())
    )
    return check_trip_freshness(lake).withColumn(
        "gold_current", col("gold_current") & summaries_fresh
    )


def catch_up(lake: Lake, rules: Rules = TRIP_RULES) -> CatchUpResult:
    """Ingest landing months missing from bronze, then rebuild stale months in silver, the quality report and gold.

    Months already in bronze are never reingested, because that would drop their appended late-arriving trips. Each
    dataset is checked independently, so this also recovers from a partially completed job.
    """
    run_id = new_run_id()
    lake.bronze.recover()
    lake.silver.recover()
    new_periods = sorted(lake.landing.files().keys() - lake.bronze.periods())
    for period in new_periods:
        ingest_month(lake, YELLOW.name, *period, run_id=run_id)
    bronze_periods = lake.bronze.periods()
    if not bronze_periods:
        return CatchUpResult([], [], [])

    freshness = {
        Period.of(*row[:2]): row for row in check_trip_freshness(lake).collect()
    }
    freshness = {
        period: freshness[period] for period in bronze_periods if period in freshness
    }
    stale_silver_periods = [
        period for period, row in freshness.items() if not row.silver_current
    ]
    if stale_silver_periods:
        transform_periods(lake, stale_silver_periods)
    fresh_periods = _get_fresh_summary_periods(lake)
    fresh_periods[GOLD_TRIPS] = {
        period for period, row in freshness.items() if row.gold_current
    }
    for dataset, periods in fresh_periods.items():
        stale_periods = [period for period in freshness if period not in periods]
        if stale_periods and dataset == QUALITY_REPORT:
            check_periods(lake, stale_periods, run_id=run_id, rules=rules)
        elif stale_periods:
            refresh_gold(lake, stale_periods, datasets=[dataset])
    stale_gold_periods = sorted(
        freshness.keys() - set.intersection(*fresh_periods.values())
    )
    log.info(
        "Rebuilt %s",
        ", ".join(map(str, stale_gold_periods)) or "nothing: all months are current",
    )
    return CatchUpResult(new_periods, stale_silver_periods, stale_gold_periods)


def _get_fresh_summary_periods(lake: Lake) -> dict[Dataset, set[Period]]:
    silver_files = lake.silver.read().inputFiles() if lake.silver.exists() else []
    tables = {dataset: lake.gold(dataset) for dataset in (MONTHLY_KPIS, HOURLY_KPIS)}
    tables[QUALITY_REPORT] = lake.quality_report
    return {
        dataset: get_fresh_periods(table, silver_files)
        for dataset, table in tables.items()
    }


def check_trip_freshness(lake: Lake) -> DataFrame:
    """Like `check_freshness`, but for trip-level tables: `gold_current` covers only the gold trips table."""
    layers = {
        "bronze": lake.bronze,
        "silver": lake.silver,
        "gold": lake.gold(GOLD_TRIPS),
    }
    run_keys = (*PERIOD, "ingestion_run_id")
    layer_counts = [
        table.read().groupBy(*run_keys).count().withColumn("layer", lit(layer))
        for layer, table in layers.items()
        if layer == "bronze" or table.exists()
    ]
    return (
        union_all(layer_counts)
        .groupBy(*run_keys)
        .agg(
            *[
                expr(f"sum(IF(layer = '{layer}', count, 0)) AS {layer}")
                for layer in layers
            ]
        )
        .groupBy(*PERIOD)
        .agg(
            *[F.sum(layer).alias(f"{layer}_rows") for layer in layers],
            expr("bool_and(silver = bronze) AS silver_current"),
            expr("bool_and(silver = bronze AND gold = bronze) AS gold_current"),
        )
    )
