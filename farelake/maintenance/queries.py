"""Maintenance jobs over a directory of consolidated tables. Output goes under `root` (default: a scratch directory)."""

from pyspark.sql import DataFrame, SparkSession

from farelake.functions.months import in_periods
from farelake.lake import Lake
from farelake.maintenance import corrections, refiling, reissues, repeats, restatements
from farelake.plans import bronze, gold
from farelake.plans.silver import load_silver
from farelake.schemas import HOURLY_KPIS
from farelake.sources.lineage import new_run_id
from farelake.sources.storage import join
from farelake.sources.stored import collect_periods
from farelake.sources.tables import (
    REISSUES,
    SUBMISSIONS,
    period_filter,
    read_with_lineage,
    read_trips,
)


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily diff of the rows that accepting the reissued months would keep, remove and add."""
    reissue = read_trips(spark, data_dir, REISSUES)
    return reissues.compare_versions(
        read_trips(spark, data_dir, files=period_filter(collect_periods(reissue))),
        reissue,
    )


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build silver and gold, accept the reissues, refresh gold for those months only, and return the hourly KPIs."""
    lake = Lake.at(spark, root)
    load_silver(lake, read_with_lineage(spark, data_dir))
    gold.build_gold(lake)
    reissued_periods = reissues.accept_reissue(
        lake, read_with_lineage(spark, data_dir, REISSUES)
    )
    gold.refresh_gold(lake, reissued_periods)
    return (
        lake.gold(HOURLY_KPIS)
        .read()
        .withColumn("refreshed", in_periods(reissued_periods))
    )


def late_delivery_append(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load bronze, append late-arriving trips under a separate run id, and count each run's rows per period."""
    lake = Lake.at(spark, root)
    late_run_id = new_run_id()
    lake.bronze.write(read_with_lineage(spark, data_dir))
    bronze.append_late_trips(
        lake, read_with_lineage(spark, data_dir, SUBMISSIONS, run_id=late_run_id)
    )
    return bronze.run_contribution(lake.bronze.read(), late_run_id)


def corrections_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store the trips, merge all vendor submissions into them, and return the merged table."""
    table = corrections.store_trips(
        read_trips(spark, data_dir), join(Lake.at(spark, root).root, "corrected_trips")
    )
    corrections.merge_submissions(table, read_trips(spark, data_dir, SUBMISSIONS))
    return table.read()


def kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily changes to each month's trip count and revenue from vendor submissions, with running totals."""
    return restatements.restatement_history(
        read_trips(spark, data_dir), read_trips(spark, data_dir, SUBMISSIONS)
    )


def trips_deduplicate(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store and return the deduplicated trips, each with its occurrence count and distinct period count."""
    return repeats.store_distinct_trips(
        read_trips(spark, data_dir), Lake.at(spark, root).root
    ).read()


def refile_by_pickup_month(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store the trips partitioned by pickup month, and report how late each month's trips arrived."""
    return refiling.arrival_delays(
        refiling.partition_by_pickup_month(
            read_trips(spark, data_dir), Lake.at(spark, root).root
        )
    )
