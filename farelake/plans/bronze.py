"""Landing-to-bronze ingestion that preserves every source row and column and adds lineage."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StringType, StructType

from farelake.errors import MissingPeriodsError
from farelake.functions import exact
from farelake.functions.months import in_periods, period_literals
from farelake.lake import Lake
from farelake.operators.conform import (
    align,
    merge_schemas,
    missing_columns,
    schemas_match,
    union_all,
    union_with_schema_merge,
)
from farelake.periods import (
    DEFAULT_MONTHS,
    DEFAULT_YEAR,
    PERIOD,
    Months,
    Period,
    make_periods,
)
from farelake.plans.inspection import inspect_landing
from farelake.plans.reconciliation import rows_per_period
from farelake.schemas import (
    PERIOD_FIELDS,
    TRIP_COLUMNS,
    YELLOW_FILE_SCHEMA,
    get_lake_service,
)
from farelake.session import run_concurrently
from farelake.sources import storage
from farelake.sources.landing import read_file
from farelake.sources.lineage import LINEAGE_COLUMNS, new_run_id, with_lineage
from farelake.sources.stored import (
    APPEND,
    OVERWRITE,
    PeriodTable,
    validate_write_mode,
    collect_periods,
    idempotent_write_mode,
)

log = logging.getLogger(__name__)


def ingest_month(
    lake: Lake,
    service: str,
    year: int,
    month: int | str,
    mode: str = OVERWRITE,
    source: str | None = None,
    run_id: str | None = None,
) -> int:
    """Ingest one month's landing file, or the Parquet data at `source`, and return the number of rows written.

    Overwrite mode replaces only this month's partition. Append mode is not idempotent: a rerun duplicates the rows.
    """
    service = get_lake_service(service).name
    period = Period.of(year, month)
    validate_write_mode(mode)
    if source is not None and not storage.exists(lake.spark, source):
        raise MissingPeriodsError(source, [period])
    path = source or lake.landing.require([period])[period]
    source_df = read_file(lake.spark, path).withColumns(period_literals(period))
    bronze_df = with_lineage(source_df, service, run_id or new_run_id())
    if mode == APPEND:
        return append_rows(lake.bronze, bronze_df, [period])
    return lake.bronze.write(bronze_df, mode, [period]).rows


def ingest_months(
    lake: Lake,
    service: str,
    year: int = DEFAULT_YEAR,
    months: Months = DEFAULT_MONTHS,
    mode: str = OVERWRITE,
    run_id: str | None = None,
) -> dict[str, int]:
    """Ingest several months under one run ID and return their row counts. Nothing is written if any month is missing.

    Each file is read with its own schema, then all are widened to a common schema and stored in a single write.
    """
    service, mode, run_id = (
        get_lake_service(service).name,
        idempotent_write_mode(mode),
        run_id or new_run_id(),
    )
    periods = make_periods(year, months)
    source_dfs = [
        with_lineage(scan, service, run_id) for scan in lake.landing.scans(periods)
    ]
    _reject_mixed_text_and_typed([df.schema for df in source_dfs])
    return lake.bronze.write(
        union_with_schema_merge(source_dfs), mode, periods
    ).by_month


def try_ingest_months(
    lake: Lake, service: str, year: int = DEFAULT_YEAR, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Run `ingest_months` and return monthly landing and bronze row counts. Flag missing files instead of raising."""
    months, missing_periods = list(months), []
    try:
        ingest_months(lake, service, year, months)
    except MissingPeriodsError as error:
        log.warning("The reload was refused: %s", error)
        missing_periods = error.periods
    landing_profile = inspect_landing(lake, year, months).profile
    report = landing_profile.select(
        *PERIOD,
        col("row_count").alias("landing_rows"),
        in_periods(missing_periods).alias("file_missing"),
        lit(bool(missing_periods)).alias("refused"),
    )
    if not lake.bronze.periods(year):
        return report.withColumn("bronze_rows", lit(0).cast("bigint"))
    bronze_counts = rows_per_period(lake.bronze.read(year), "bronze_rows")
    return report.join(bronze_counts, list(PERIOD), "left").fillna(0, ["bronze_rows"])


def read_bronze(
    lake: Lake, year: int | None = None, months: Months | None = None
) -> DataFrame:
    """Read bronze in its ingestion column order: source columns, then service, period and lineage."""
    df = lake.bronze.read(year, months)
    metadata_columns = (*lake.bronze.partition_columns, *LINEAGE_COLUMNS)
    return df.select(
        *[name for name in df.columns if name not in metadata_columns],
        *metadata_columns,
    )


def read_typed(
    lake: Lake, year: int | None = None, months: Months | None = None
) -> DataFrame:
    """Read bronze as the 19 trip columns in their canonical types plus the period, as all audits and models expect."""
    return read_typed_periods(lake, lake.bronze.periods(year, months))


def read_typed_periods(lake: Lake, periods: Sequence[Period]) -> DataFrame:
    """Read the given bronze periods with the same schema as `read_typed`."""
    schema = StructType([*YELLOW_FILE_SCHEMA, *PERIOD_FIELDS])
    return union_all([align(scan, schema) for scan in lake.bronze.scans(periods)])


def append_rows(bronze: PeriodTable, df: DataFrame, periods: Sequence[Period]) -> int:
    """Append `df`, whose rows must belong to `periods`, and return the number of rows written.

    Parquet files with conflicting types cannot be read together, so each month's partition must keep one schema. New
    rows are widened to their partition's schema, leaving existing files untouched. A partition is rewritten first
    only if its schema is too narrow for them. The append is atomic across all partitions.
    """
    bronze.recover()
    existing_periods = [period for period in bronze.periods() if period in periods]
    schemas = dict(
        zip(
            existing_periods,
            run_concurrently(bronze.spark, bronze.schema_of, existing_periods),
        )
    )
    _reject_mixed_text_and_typed([*schemas.values(), df.schema])
    merged_schema = merge_schemas([*schemas.values(), df.schema])
    periods_by_schema: dict[StructType, list[Period]] = {}
    for period in sorted(set(periods)):
        periods_by_schema.setdefault(
            merge_schemas([schemas.get(period, merged_schema), df.schema]), []
        ).append(period)
    for schema, schema_periods in periods_by_schema.items():
        periods_to_widen = [
            period
            for period in schema_periods
            if period in schemas and not schemas_match(schemas[period], schema)
        ]
        if periods_to_widen:
            log.warning(
                "Widening %s in %s to hold the appended columns",
                ", ".join(map(str, periods_to_widen)),
                bronze.path,
            )
            bronze.rewrite(
                align(bronze.read_periods(periods_to_widen), schema), periods_to_widen
            )
    if len(periods_by_schema) <= 1:
        return bronze.write(align(df, merged_schema), APPEND).rows
    aligned_dfs = [
        align(df, schema).filter(in_periods(schema_periods))
        for schema, schema_periods in periods_by_schema.items()
    ]
    return bronze.replace_files({}, *aligned_dfs).rows


def late_trips(submissions: DataFrame) -> DataFrame:
    """Return the submissions that add a trip, as bronze rows. The input must include lineage columns."""
    return submissions.filter(col("change_kind") == "add").select(
        *TRIP_COLUMNS, "service_type", *PERIOD, *LINEAGE_COLUMNS
    )


def append_late_trips(lake: Lake, submissions: DataFrame) -> int:
    """Append late-arriving trips that vendors submitted after their month closed, and return the row count."""
    trips = late_trips(submissions)
    return append_rows(lake.bronze, trips, collect_periods(trips))


def column_coverage(bronze_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Count rows and non-null values per month and run. `columns` maps output names to bronze columns."""
    missing = missing_columns(bronze_df.columns, columns.values(), ignore_case=True)
    non_null_counts = [
        count(lit(None) if column in missing else column).alias(name)
        for name, column in columns.items()
    ]
    return (
        bronze_df.groupBy("service_type", *PERIOD, "ingestion_run_id")
        .agg(count("*").alias("row_count"), *non_null_counts)
        .select("service_type", *PERIOD, "row_count", *columns, "ingestion_run_id")
    )


def run_contribution(bronze_df: DataFrame, run_id: str) -> DataFrame:
    """Return monthly row counts for `run_id` and for all other runs, with their combined revenue."""
    run_totals = bronze_df.groupBy(*PERIOD, "ingestion_run_id").agg(
        count("*").alias("rows"), exact.sum_state("total_amount").alias("amounts")
    )
    appended_count = F.sum(
        when(col("ingestion_run_id") == run_id, col("rows")).otherwise(0)
    )
    monthly_totals = run_totals.groupBy(*PERIOD).agg(
        (F.sum("rows") - appended_count).alias("rows_before"),
        appended_count.alias("rows_appended"),
        F.sum("rows").alias("row_count"),
        count("ingestion_run_id").alias("run_ids"),
        exact.add("amounts").alias("amounts"),
    )
    return monthly_totals.withColumn("total_revenue", exact.total("amounts", 2)).drop(
        "amounts"
    )


def _reject_mixed_text_and_typed(schemas: Sequence[StructType]) -> None:
    """Raise if merging `schemas` would widen a typed column to string, since bronze must preserve typed values."""
    string_columns = {
        field.name.lower()
        for field in merge_schemas(schemas)
        if isinstance(field.dataType, StringType)
    }
    conflicts = {
        field.name
        for schema in schemas
        for field in schema
        if field.name.lower() in string_columns
        and field.dataType.typeName() not in ("string", "void")
    }
    if conflicts:
        raise ValueError(
            f"{', '.join(sorted(conflicts))} would turn into text; load such months in runs of their own"
        )
