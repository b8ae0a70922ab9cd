"""Build, write and query the data quality report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, desc, lit, when

from farelake.functions import clock
from farelake.functions.months import period_number
from farelake.lake import Lake
from farelake.periods import PERIOD, Months, Period
from farelake.plans.provenance import record_build
from farelake.plans.silver import read_silver
from farelake.quality.rules import RULE_INPUT_COLUMNS, TRIP_RULES, Rules, count_failures
from farelake.schemas import QUALITY_REPORT, VENDOR, YELLOW
from farelake.sources.exports import Report
from farelake.sources.lineage import new_run_id
from farelake.sources.stored import OVERWRITE


def check_quality(
    lake: Lake,
    year: int | None = None,
    months: Months | None = None,
    mode: str = OVERWRITE,
    run_id: str | None = None,
    rules: Rules = TRIP_RULES,
) -> int:
    """Validate the silver table, write the report, register it as a view, and return the number of rows written.

    Overwrite mode replaces only the evaluated months; append mode keeps their earlier runs. Rule failures never raise.
    """
    return check_periods(lake, lake.silver.periods(year, months), mode, run_id, rules)


def check_periods(
    lake: Lake,
    periods: Sequence[Period],
    mode: str = OVERWRITE,
    run_id: str | None = None,
    rules: Rules = TRIP_RULES,
) -> int:
    """Run the same checks as `check_quality` on an explicit list of stored periods."""
    silver = read_silver(
        lake, periods, required=RULE_INPUT_COLUMNS, reader=QUALITY_REPORT.name
    )
    write_result = lake.quality_report.write(
        build_quality_report(silver, run_id, rules), mode, periods
    )
    record_build(lake.quality_report, silver.inputFiles(), periods)
    lake.quality_report.create_view(QUALITY_REPORT.name)
    return write_result.rows


def build_quality_report(
    trips: DataFrame, run_id: str | None = None, rules: Rules = TRIP_RULES
) -> DataFrame:
    """Build the report for one run: failure counts per period and rule, with a run ID and timestamp."""
    audit_cols = {
        "run_id": lit(run_id or new_run_id()),
        "service_type": lit(YELLOW.name),
        "created_at": current_timestamp(),
    }
    return (
        count_failures(trips, rules=rules)
        .withColumns(audit_cols)
        .select(*QUALITY_REPORT.schema.names)
    )


def sorted_report(report: DataFrame) -> Report:
    """Return the full report, ordered by period and rule."""
    df = report.select(
        *PERIOD, "rule_name", "total_records", "failed_records", "failed_percentage"
    )
    return Report("quality_listing", df, (*PERIOD, "rule_name"))


def summary(report: DataFrame) -> Report:
    """Summarize the failed rules per period across all runs in the report."""
    df = (
        report.groupBy(*PERIOD, "rule_name")
        .agg(
            F.max("total_records").alias("total_records"),
            F.sum("failed_records").alias("failed_records"),
            F.max("failed_percentage").alias("max_failed_percentage"),
        )
        .filter("failed_records > 0")
    )
    return Report("quality_summary", df, (*PERIOD, desc("failed_records"), "rule_name"))


def read_summary(lake: Lake) -> Report | None:
    """Return the summary of the lake's quality report, or None if no report exists."""
    return summary(lake.quality_report.read()) if lake.quality_report.exists() else None


def top_failing_rules(report: DataFrame, limit: int = 50) -> Report:
    """Return the top `limit` (period, rule) pairs by failure percentage."""
    sort_keys = (
        desc("failed_percentage"),
        desc("failed_records"),
        *PERIOD,
        "rule_name",
    )
    failures = report.filter("failed_records > 0").select(
        *PERIOD, "rule_name", "failed_records", "failed_percentage"
    )
    return Report(
        "quality_worst_rules", failures.orderBy(*sort_keys).limit(limit), sort_keys
    )


def failures_by_vendor_day(trips: DataFrame) -> DataFrame:
    """Count rule failures per vendor and pickup date, for root cause analysis of a month's failures."""
    with_pickup_date = trips.withColumn("pickup_date", clock.pickup_date())
    return count_failures(with_pickup_date, (VENDOR, "pickup_date")).filter(
        "failed_records > 0"
    )


def failure_trend(report: DataFrame) -> DataFrame:
    """Compare each rule's failure rate with the previous calendar month and count consecutive monthly increases.

    `report` must contain one run per period.
    """
    rule_window = Window.partitionBy("rule_name").orderBy("month")
    prev_month_window = rule_window.rangeBetween(-1, -1)
    with_prev_month = report.withColumn("month", period_number()).select(
        "*",
        F.max("failed_records").over(prev_month_window).alias("failed_before"),
        F.max("total_records").over(prev_month_window).alias("total_before"),
    )
    # Cross-multiply to compare the two rates without floating-point error.
    failed, prev_failed = (
        col(name).cast("decimal(19,0)") for name in ("failed_records", "failed_before")
    )
    rate_increased = (
        failed * col("total_before") > prev_failed * col("total_records")
    ).eqNullSafe(True)
    last_month_without_increase = F.max(when(~rate_increased, col("month"))).over(
        rule_window
    )
    return with_prev_month.select(
        *PERIOD,
        "rule_name",
        (100 * col("failed_records") / col("total_records")).alias("failed_percentage"),
        (100 * col("failed_before") / col("total_before")).alias("previous_percentage"),
        (col("month") - last_month_without_increase).alias("rising_months"),
    )
