"""Profile landing files and detect schema drift before ingestion."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import StructType

from farelake.lake import Lake
from farelake.operators.conform import missing_columns, union_all
from farelake.periods import (
    DEFAULT_MONTHS,
    DEFAULT_YEAR,
    PERIOD,
    Months,
    Period,
    make_periods,
)
from farelake.schemas import INT, TEXT, YELLOW, struct
from farelake.session import create_local_df, run_concurrently
from farelake.sources.landing import (
    FOLDER_FIELDS,
    LandingZone,
    read_file,
    with_folder_period,
)

_FILE_KEY_FIELDS = struct(source_table=TEXT, reference_year=INT, reference_month=TEXT)
_COLUMN_SUMMARY_FIELDS = struct(
    column_count=INT, column_list=TEXT, missing_required=TEXT
)
_DRIFT_SCHEMA = StructType(
    [*_FILE_KEY_FIELDS, *struct(side=TEXT, field_name=TEXT, field_type=TEXT)]
)


class LandingFile(NamedTuple):
    """A feed's file for one month, with the schema read from that file."""

    feed: str
    period: Period
    zone_path: str
    path: str
    schema: StructType

    @property
    def fields(self) -> set[tuple[str, str]]:
        """The name and type of every column."""
        return {(field.name, field.dataType.simpleString()) for field in self.schema}


class InspectionResult(NamedTuple):
    """The file profile and schema drift report returned by `inspect_landing`."""

    profile: DataFrame
    drift: DataFrame


def inspect_landing(
    lake: Lake, year: int = DEFAULT_YEAR, months: Months = DEFAULT_MONTHS
) -> InspectionResult:
    """Profile the landing files for the given months and compare their schemas. Missing files do not raise."""
    expected = make_periods(year, months)
    files = describe_files(lake.spark, {YELLOW.name: lake.landing}, only=expected)
    return InspectionResult(
        profile_files(lake.spark, files, {YELLOW.name: expected}),
        detect_schema_drift(lake.spark, files),
    )


def describe_files(
    spark: SparkSession,
    feeds: Mapping[str, LandingZone],
    only: Sequence[Period] | None = None,
) -> list[LandingFile]:
    """Return file metadata for `feeds`, ordered by feed and then by period. Only Parquet footers are read."""
    file_entries = [
        (feed, period, zone.path, path)
        for feed, zone in feeds.items()
        for period, path in zone.files().items()
        if only is None or period in only
    ]
    return run_concurrently(
        spark,
        lambda entry: LandingFile(*entry, read_file(spark, entry[-1]).schema),
        file_entries,
    )


def profile_files(
    spark: SparkSession,
    files: Sequence[LandingFile],
    expected: Mapping[str, Sequence[Period]],
) -> DataFrame:
    """Report each file's row count, columns and missing required columns, plus a row per missing expected file.

    Empty files are reported as missing.
    """
    columns = {
        (feed, period): None for feed, periods in expected.items() for period in periods
    }
    columns |= {(file.feed, file.period): file.schema.names for file in files}
    profile_df = create_local_df(
        spark,
        [
            (feed, period.year, period.month_text, *_summarize_columns(names))
            for (feed, period), names in columns.items()
        ],
        StructType([*_FILE_KEY_FIELDS, *_COLUMN_SUMMARY_FIELDS]),
    )
    if files:
        profile_df = profile_df.join(
            _count_rows(spark, files), _FILE_KEY_FIELDS.names, "left"
        )
    row_count = coalesce("row_count", lit(0)) if files else lit(0)
    return profile_df.select(
        *_FILE_KEY_FIELDS.names,
        (row_count > 0).alias("present"),
        row_count.cast("bigint").alias("row_count"),
        *[
            when(row_count > 0, col(name)).alias(name)
            for name in _COLUMN_SUMMARY_FIELDS.names
        ],
    )


def detect_schema_drift(spark: SparkSession, files: Sequence[LandingFile]) -> DataFrame:
    """Return the (name, type) pairs that differ between the first file and each later file.

    The comparison is case-sensitive and ignores column order.
    """
    differences = [
        (file.feed, file.period.year, file.period.month_text, side, *field)
        for file in files[1:]
        for side, fields in (
            ("only_in_base", files[0].fields - file.fields),
            ("only_in_file", file.fields - files[0].fields),
        )
        for field in sorted(fields)
    ]
    return create_local_df(spark, differences, _DRIFT_SCHEMA)


def _summarize_columns(names: list[str] | None) -> tuple:
    if names is None:
        return None, None, None
    return (
        len(names),
        ",".join(names),
        ",".join(missing_columns(names, YELLOW.required)),
    )


def _count_rows(spark: SparkSession, files: Sequence[LandingFile]) -> DataFrame:
    """Count the rows in each file with one scan per feed.

    No data columns are selected, so only Parquet footers are read and file schemas may differ.
    """
    scans = [
        spark.read.schema(FOLDER_FIELDS)
        .option("basePath", zone_path)
        .parquet(*[file.path for file in files if file.feed == feed])
        .withColumn("source_table", lit(feed))
        for feed, zone_path in {file.feed: file.zone_path for file in files}.items()
    ]
    return (
        with_folder_period(union_all(scans))
        .groupBy("source_table", *PERIOD)
        .agg(count("*").alias("row_count"))
    )
