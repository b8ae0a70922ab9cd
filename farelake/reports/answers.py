"""Build and export the two KPI reports. They read only the small KPI datasets, never trip-level data."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from farelake.functions.months import is_period_sql, period_label
from farelake.lake import Lake
from farelake.operators.conform import union_all
from farelake.periods import DEFAULT_YEAR, PERIOD, Period
from farelake.quality.report import read_summary
from farelake.schemas import HOURLY_KPIS, MONTHLY_KPIS
from farelake.session import run_concurrently
from farelake.sources.exports import Report

log = logging.getLogger(__name__)

MAY = Period(DEFAULT_YEAR, 5)


def monthly_amount(monthly_kpis: DataFrame) -> Report:
    """Report the average total amount per trip for each month."""
    rounded_cols = {
        name: F.round(name, 2) for name in ("avg_total_amount", "total_revenue")
    }
    return Report(
        "monthly_amount",
        monthly_kpis.select(*MONTHLY_KPIS.schema.names).withColumns(rounded_cols),
        PERIOD,
    )


def may_passengers(hourly_kpis: DataFrame, year: int = MAY.year) -> Report:
    """Report the average passenger count by pickup hour for May of `year`."""
    df = hourly_kpis.filter(is_period_sql(Period(year, MAY.month))).select(
        "pickup_hour",
        F.round("avg_passenger_count", 2).alias("avg_passenger_count"),
        "total_trips",
    )
    return Report("may_passengers", df, ("pickup_hour",))


def export_answers(
    lake: Lake, year: int = MAY.year, write: bool = True
) -> dict[str, Report]:
    """Build the KPI reports from gold and, if `write` is true, overwrite the CSV files in the lake's export directory.

    Both KPI datasets must exist. If there is no quality report, its summary is skipped with a warning.
    """
    reports = [
        monthly_amount(lake.gold(MONTHLY_KPIS).read()),
        may_passengers(lake.gold(HOURLY_KPIS).read(), year),
    ]
    quality_summary = read_summary(lake)
    if quality_summary is None:
        log.warning(
            "There is no quality report at %s; its summary is not exported",
            lake.quality_report.path,
        )
    else:
        reports.append(quality_summary)
    if write:
        run_concurrently(
            lake.spark, lambda report: report.export(lake.exports), reports
        )
    return {report.name: report for report in reports}


def list_exported_rows(reports: Mapping[str, Report], export_dir: str) -> DataFrame:
    """Union the data rows of the exported reports, each with its line number, label, record count and main metric."""
    columns_by_report = {
        "monthly_amount": (period_label(), "total_trips", "avg_total_amount"),
        "may_passengers": (
            col("pickup_hour").cast("string"),
            "total_trips",
            "avg_passenger_count",
        ),
        "quality_summary": (
            concat_ws("/", period_label(), "rule_name"),
            "failed_records",
            "max_failed_percentage",
        ),
    }
    export_dfs = [
        report.exported(export_dir).select(
            lit(name), "line_no", *columns_by_report[name]
        )
        for name, report in reports.items()
    ]
    return union_all(export_dfs).toDF(
        "export_name", "line_no", "line_label", "records", "metric"
    )
