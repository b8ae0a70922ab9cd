"""Run the layer jobs on a directory of consolidated tables.

Layers are written under `root`, which defaults to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farelake.functions import clock
from farelake.functions.months import in_periods
from farelake.lake import Lake
from farelake.operators.conform import union_with_schema_merge
from farelake.periods import DEFAULT_MONTHS, DEFAULT_YEAR, PERIOD, Months
from farelake.plans import catch_up, gold, reconciliation, silver, verification
from farelake.schemas import DROPOFF, GREEN, PICKUP, VENDOR, YELLOW
from farelake.sources.storage import join
from farelake.sources.stored import PeriodTable
from farelake.sources.tables import (
    ARCHIVE,
    FILE_PERIOD,
    GREEN_TRIPS,
    REISSUES,
    TRIPS,
    read_table,
    read_with_lineage,
    read_trips,
)


def silver_transform_month(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    year: int = DEFAULT_YEAR,
    month: int = 3,
) -> DataFrame:
    """Load the reissued files into bronze, transform one month to silver, and read that month back."""
    lake = Lake.at(spark, root)
    lake.bronze.write(read_with_lineage(spark, data_dir, REISSUES))
    silver.transform_month(lake, year, month)
    return lake.silver.read(year, [month])


def silver_transform_all_months(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    year: int = DEFAULT_YEAR,
    months: Months = DEFAULT_MONTHS,
) -> DataFrame:
    """Load all trips into bronze, rebuild silver for the given months, and return the silver table."""
    lake = Lake.at(spark, root)
    lake.bronze.write(read_with_lineage(spark, data_dir))
    silver.transform_months(lake, year, months)
    return lake.silver.read()


def archive_conformance(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill silver from the archived months, whose columns are all strings, and return the silver table."""
    lake = Lake.at(spark, root)
    silver.load_silver(lake, read_trips(spark, data_dir, ARCHIVE))
    return lake.silver.read()


def required_columns_gate(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate and load each trip feed into silver separately, and report its status and missing columns."""
    sources = {
        name: read_with_lineage(spark, data_dir, name)
        for name in (TRIPS, REISSUES, ARCHIVE)
    }
    sources[GREEN_TRIPS] = read_with_lineage(spark, data_dir, GREEN_TRIPS, GREEN)
    return silver.validate_and_load_sources(
        spark, sources, join(Lake.at(spark, root).root, "silver")
    )


def silver_period_scan(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    year: int | None = DEFAULT_YEAR,
    months: Months = (2, "05", "12"),
) -> DataFrame:
    """Write both services to one table, and read back the yellow trips for `year` and `months`."""
    path = join(Lake.at(spark, root).root, "fleet_trips")
    for service, feed in ((YELLOW, TRIPS), (GREEN, GREEN_TRIPS)):
        trips = read_trips(spark, data_dir, feed).withColumn(
            "service_type", lit(service.name)
        )
        PeriodTable(spark, path, service=service.name).write(trips)
    yellow_trips = PeriodTable(spark, path, service=YELLOW.name).read(year, months)
    return yellow_trips.select(
        "service_type",
        *PERIOD,
        VENDOR,
        PICKUP,
        DROPOFF,
        "passenger_count",
        "total_amount"
    )


def drifted_files_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the original and reissued files under a merged schema, tagging each row with its source feed."""
    union_df = union_with_schema_merge(
        [
            read_table(spark, data_dir, name).select(
                lit(name).alias("source_table"), "*"
            )
            for name in (TRIPS, REISSUES)
        ]
    )
    return union_df.select(
        *[name for name in union_df.columns if name not in FILE_PERIOD], *FILE_PERIOD
    )


def month_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows in each period."""
    return reconciliation.rows_per_period(read_trips(spark, data_dir))


def gold_trip_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold trip detail. The consolidated table has no lineage, so both lineage columns are null."""
    return gold.trip_detail(silver.to_silver(read_trips(spark, data_dir)))


def gold_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average amount, trip count and revenue per period."""
    return gold.monthly_kpis(read_trips(spark, data_dir))


def gold_hourly_passenger_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average passenger count and the trip count per period and pickup hour."""
    return gold.hourly_passenger_kpis(
        read_trips(spark, data_dir).withColumn("pickup_hour", clock.pickup_hour())
    )


def gold_build(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    year: int = DEFAULT_YEAR,
    months: Months = (),
) -> DataFrame:
    """Load all trips into silver, build gold for one year, and return the totals for each gold dataset."""
    lake = Lake.at(spark, root)
    silver.load_silver(lake, read_with_lineage(spark, data_dir))
    gold.build_gold(lake, year, months)
    return reconciliation.gold_totals(lake)


def layer_catch_up(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Populate all layers, load the reissues into bronze only, then detect and rebuild the stale months."""
    lake = Lake.at(spark, root)
    lake.bronze.write(read_with_lineage(spark, data_dir))
    catch_up.catch_up(lake)
    lake.bronze.write(read_with_lineage(spark, data_dir, REISSUES))
    rebuilt_periods = catch_up.catch_up(lake).gold
    return reconciliation.layers_by_period(lake).withColumn(
        "rebuilt", in_periods(rebuilt_periods)
    )


def layer_verification(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Populate all layers, load the reissues into bronze, and report per day whether silver and gold still match it."""
    lake = Lake.at(spark, root)
    lake.bronze.write(read_with_lineage(spark, data_dir))
    silver.transform_periods(lake, lake.bronze.periods())
    gold.refresh_gold(lake, lake.silver.periods())
    lake.bronze.write(read_with_lineage(spark, data_dir, REISSUES))
    return verification.compare_layers(lake)
