"""Consolidated tables: all files of a feed in one Parquet table, `<data_dir>/<name>.parquet`.

Two integer columns, `file_year` and `file_month`, identify each row's monthly source file.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from farelake.functions.months import period_from
from farelake.periods import Period
from farelake.schemas import YELLOW, Service
from farelake.sources import storage
from farelake.sources.lineage import new_run_id, with_lineage

TRIPS = "yellow_trips"
REISSUES = "yellow_reissues"
SUBMISSIONS = "yellow_supplements"
ARCHIVE = "yellow_archive"
GREEN_TRIPS = "green_trips"
ZONES = "taxi_zones"

FILE_YEAR, FILE_MONTH = FILE_PERIOD = ("file_year", "file_month")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a consolidated table."""
    return storage.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a consolidated table without transforming it."""
    return spark.read.parquet(table_path(data_dir, name))


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup table: `LocationID`, `Borough`, `zone_name` and `service_zone`."""
    return read_table(spark, data_dir, ZONES)


def read_trips(
    spark: SparkSession, data_dir: str, name: str = TRIPS, files: Column | None = None
) -> DataFrame:
    """Read a feed with period columns. The `files` predicate, from `period_filter` or `files_before`, is pushed down."""
    df = read_table(spark, data_dir, name)
    return with_period(df if files is None else df.filter(files))


def read_with_lineage(
    spark: SparkSession,
    data_dir: str,
    name: str = TRIPS,
    service: Service = YELLOW,
    run_id: str | None = None,
    files: Column | None = None,
) -> DataFrame:
    """Read a feed with the bronze layer's service, period and lineage columns."""
    return with_lineage(
        read_trips(spark, data_dir, name, files), service.name, run_id or new_run_id()
    )


def with_period(df: DataFrame) -> DataFrame:
    """Replace `file_year` and `file_month` with the period columns."""
    return df.withColumns(period_from(*FILE_PERIOD)).drop(*FILE_PERIOD)


def period_filter(periods: Sequence[Period]) -> Column:
    """Build a predicate that matches rows from the source files of `periods`."""
    months_by_year = defaultdict(list)
    for period in periods:
        months_by_year[period.year].append(str(period.month))
    clauses = [
        f"{FILE_YEAR} = {year} AND {FILE_MONTH} IN ({', '.join(months)})"
        for year, months in months_by_year.items()
    ]
    return expr(" OR ".join(clauses) or "false")


def files_before(period: Period) -> Column:
    """Build a predicate that matches rows from the source files of all months before `period`."""
    return expr(
        f"{FILE_YEAR} < {period.year} OR {FILE_YEAR} = {period.year} AND {FILE_MONTH} < {period.month}"
    )
