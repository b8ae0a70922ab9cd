"""Bronze to silver: enforce a fixed schema and derive date, hour and duration. No quality filters are applied."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType

from farelake.errors import MissingColumnsError
from farelake.functions import clock
from farelake.lake import Lake
from farelake.operators.conform import (
    conform,
    missing_columns,
    require_columns,
    union_all,
)
from farelake.periods import (
    DEFAULT_MONTHS,
    DEFAULT_YEAR,
    PERIOD,
    Months,
    Period,
    make_periods,
)
from farelake.schemas import (
    BIGINT,
    SILVER_TRIPS,
    TEXT,
    TRIP_COLUMNS,
    VENDOR,
    YELLOW,
    struct,
)
from farelake.session import create_local_df, run_concurrently
from farelake.sources.storage import join
from farelake.sources.stored import (
    OVERWRITE,
    PeriodTable,
    WriteResult,
    idempotent_write_mode,
)

log = logging.getLogger(__name__)

OPTIONAL_TRIP_COLUMNS = tuple(
    name
    for name in SILVER_TRIPS.schema.names
    if name in TRIP_COLUMNS and name not in SILVER_TRIPS.required
)

# Silver columns derived from the source columns.
DERIVED_COLUMNS = {
    "vendor_id": VENDOR,
    "pickup_date": clock.PICKUP_DATE,
    "pickup_hour": clock.PICKUP_HOUR,
    "trip_duration_minutes": clock.TRIP_MINUTES,
}

_ADMISSION_SCHEMA = struct(
    source_table=TEXT,
    accepted=BooleanType(),
    missing_required=TEXT,
    missing_optional=TEXT,
    rows_written=BIGINT,
)


def to_silver(trips: DataFrame) -> DataFrame:
    """Conform typed or all-string trips to the silver schema and add derived columns. Preserves the row count."""
    return conform(trips, SILVER_TRIPS, DERIVED_COLUMNS)


def transform_month(
    lake: Lake, year: int, month: int | str, mode: str = OVERWRITE
) -> int:
    """Transform one bronze month to silver and return the number of rows written. Overwrite affects only this month."""
    return transform_periods(lake, [Period.of(year, month)], mode).rows


def transform_months(
    lake: Lake,
    year: int = DEFAULT_YEAR,
    months: Months = DEFAULT_MONTHS,
    mode: str = OVERWRITE,
) -> dict[str, int]:
    """Rebuild several months in one write and return their row counts. Nothing is written if any month is missing."""
    return transform_periods(
        lake, make_periods(year, months), idempotent_write_mode(mode)
    ).by_month


def transform_periods(
    lake: Lake, periods: Sequence[Period], mode: str = OVERWRITE
) -> WriteResult:
    """Transform the given bronze periods to silver in a single write."""
    lake.bronze.require(periods)
    return lake.silver.write(silver_from_bronze(lake, periods), mode, periods)


def silver_from_bronze(lake: Lake, periods: Sequence[Period]) -> DataFrame:
    """Compute the silver rows for existing bronze periods without writing them."""
    # Conform before the union, so that columns present in one month cannot mask missing columns in another.
    return union_all([to_silver(scan) for scan in lake.bronze.scans(periods)])


def load_silver(lake: Lake, trips: DataFrame) -> int:
    """Backfill silver from yellow trips with period columns, overwriting those periods, and return the row count."""
    require_columns(trips.columns, (*SILVER_TRIPS.required, *PERIOD), SILVER_TRIPS.name)
    return lake.silver.write(
        to_silver(trips.withColumn("service_type", lit(YELLOW.name)))
    ).rows


def read_silver(
    lake: Lake, periods: Sequence[Period], required: Sequence[str], reader: str
) -> DataFrame:
    """Read yellow trips for existing `periods`. Raises an error naming `reader` if a `required` column is missing."""
    stored_columns = lake.silver.stored_columns(periods)
    require_columns(stored_columns, required, reader)
    trips = lake.silver.read_periods(periods)
    return (
        trips.filter(col("service_type") == YELLOW.name)
        if "service_type" in stored_columns
        else trips
    )


def validate_and_load_sources(
    spark: SparkSession, sources: Mapping[str, DataFrame], folder: str
) -> DataFrame:
    """Validate and load each source into its own silver table in `folder`, and report status and missing columns."""

    def load_source(name: str) -> tuple:
        source = sources[name]
        missing_optional = ",".join(
            missing_columns(source.columns, OPTIONAL_TRIP_COLUMNS, ignore_case=True)
        )
        try:
            result = PeriodTable(spark, join(folder, name), SILVER_TRIPS.schema).write(
                to_silver(source)
            )
        except MissingColumnsError as error:
            log.warning("Refused %s: %s", name, error)
            return name, False, ",".join(error.columns), missing_optional, 0
        return name, True, "", missing_optional, result.rows

    return create_local_df(
        spark, run_concurrently(spark, load_source, sources), _ADMISSION_SCHEMA
    )
