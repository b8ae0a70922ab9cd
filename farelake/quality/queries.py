"""Data quality jobs over a directory of consolidated tables. Output goes under `root` (default: scratch directory)."""

from pyspark.sql import DataFrame, SparkSession

from farelake.lake import Lake
from farelake.periods import DEFAULT_MONTHS, DEFAULT_YEAR, PERIOD, Months
from farelake.plans.silver import load_silver
from farelake.quality import audits, gaps, profiles, report, screening
from farelake.quality.rules import count_failures
from farelake.schemas import TRIP_KEY
from farelake.sources.stored import APPEND
from farelake.sources.tables import (
    ARCHIVE,
    REISSUES,
    read_with_lineage,
    read_trips,
    read_zones,
)


def quality_report(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    year: int = DEFAULT_YEAR,
    months: Months = DEFAULT_MONTHS,
) -> DataFrame:
    """Load all trips into silver, check the given months against the twelve rules, and return the stored report."""
    lake = Lake.at(spark, root)
    load_silver(lake, read_with_lineage(spark, data_dir))
    report.check_quality(lake, year, months)
    return lake.quality_report.read().orderBy(*PERIOD, "rule_name")


def quality_summary(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a quality run for the original trips, append one for the reissues, and export a failure summary of both."""
    lake = Lake.at(spark, root)
    lake.quality_report.write(report.build_quality_report(read_trips(spark, data_dir)))
    lake.quality_report.write(
        report.build_quality_report(read_trips(spark, data_dir, REISSUES)), APPEND
    )
    summary = report.read_summary(lake)
    summary.export(lake.exports)
    return summary.sorted()


def quality_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per period and rule directly from the trips, without writing any output."""
    return report.sorted_report(count_failures(read_trips(spark, data_dir))).sorted()


def quality_worst_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 (period, rule) pairs by failure percentage."""
    return report.top_failing_rules(
        count_failures(read_trips(spark, data_dir))
    ).sorted()


def quality_by_vendor_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule failures per vendor and pickup date."""
    return report.failures_by_vendor_day(read_trips(spark, data_dir))


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rule's failure rate with the previous month and count consecutive monthly increases."""
    return report.failure_trend(count_failures(read_trips(spark, data_dir)))


def quarantine_split(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write accepted and quarantined trips separately, and return the quarantined trips with their failed rules."""
    screened = screening.screen_trips(
        read_trips(spark, data_dir), Lake.at(spark, root).root
    )
    return screened.quarantine.select(
        *PERIOD,
        *TRIP_KEY,
        "passenger_count",
        "trip_distance",
        "total_amount",
        "failed_rules",
        "failed_count"
    )


def clean_vs_raw_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the KPIs with and without the trips that fail a quality rule."""
    return screening.clean_vs_raw(read_trips(spark, data_dir))


def quality_rule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count and revenue for each combination of failed rules."""
    return screening.rule_overlaps(read_trips(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count, min, max, mean and standard deviation of each measure per period."""
    return profiles.profile_columns(read_trips(spark, data_dir))


def archive_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in the string-typed archive that would become null when cast."""
    return profiles.profile_cast_failures(read_trips(spark, data_dir, ARCHIVE))


def distance_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each vendor's trip distance distribution."""
    return profiles.distance_mix_drift(read_trips(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which refunds (negative amounts) match an original trip and which are unmatched."""
    return audits.match_refunds(read_trips(spark, data_dir))


def fare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed totals against the sum of their charges, per period and vendor."""
    return audits.reconcile_fares(read_trips(spark, data_dir))


def unknown_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip zone IDs that are missing from the zone lookup table."""
    return audits.unknown_zones(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fare is an outlier for their route."""
    return audits.route_fare_outliers(read_trips(spark, data_dir))


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over an hour in which a vendor reported no trips, with the other vendors' activity in each gap."""
    return gaps.reporting_gaps(read_trips(spark, data_dir))


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a deterministic, weighted 1% audit sample that covers every (period, payment type) stratum."""
    return audits.audit_sample(read_trips(spark, data_dir), seed=seed)
