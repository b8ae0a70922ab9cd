"""Load a landing zone that contains multiple services, each with multiple schema versions.

Each `<root>/landing/incoming/<feed>/year=2023/month=01/` directory is treated as one file. Files are classified by
schema rather than by feed name, so supporting a new service or version only requires a `SchemaVersion`.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.types import StructField, StructType

from farelake.functions.months import period_literals
from farelake.lake import Lake
from farelake.operators.conform import (
    require_columns,
    union_all,
    union_with_schema_merge,
)
from farelake.periods import PERIOD, Period
from farelake.plans.gold import monthly_kpis
from farelake.plans.silver import to_silver
from farelake.schemas import (
    BIGINT,
    DOUBLE,
    DROPOFF,
    GREEN,
    GREEN_FILE_SCHEMA,
    INT,
    MONTHLY_KPIS,
    PERIOD_FIELDS,
    PICKUP,
    SILVER_TRIPS,
    TEXT,
    YELLOW,
    YELLOW_FILE_SCHEMA,
    YELLOW_REISSUE_FILE_SCHEMA,
    Service,
    struct,
)
from farelake.session import create_local_df, run_concurrently
from farelake.sources import storage
from farelake.sources.landing import LandingZone, read_file
from farelake.sources.lineage import new_run_id, with_lineage
from farelake.sources.parquet import replace_folder
from farelake.sources.stored import PeriodTable

log = logging.getLogger(__name__)

LOADED = "loaded"
SUPERSEDED = "superseded"
REFUSED = "refused"

_STATUS_FIELDS = struct(service_type=TEXT, schema_version=INT, status=TEXT, reason=TEXT)
_OUTCOME_SCHEMA = StructType(
    [*struct(source_table=TEXT), *PERIOD_FIELDS, *_STATUS_FIELDS]
)
_METRIC_FIELDS = struct(
    silver_rows=BIGINT,
    total_trips=BIGINT,
    total_revenue=DOUBLE,
    avg_duration_minutes=DOUBLE,
)


@dataclass(frozen=True)
class SchemaVersion:
    """One version of a service's file schema. A file matches if it has exactly these names and types, in any order."""

    service: Service
    version: int
    schema: StructType

    def __post_init__(self):
        require_columns(
            self.schema.names,
            self.service.required,
            f"{self.service.name} version {self.version}",
        )


KNOWN_SCHEMAS = (
    SchemaVersion(YELLOW, 1, YELLOW_FILE_SCHEMA),
    SchemaVersion(YELLOW, 2, YELLOW_REISSUE_FILE_SCHEMA),
    SchemaVersion(GREEN, 1, GREEN_FILE_SCHEMA),
)


class ServiceTables(NamedTuple):
    """The bronze, silver and KPI tables for one service. The yellow service uses the lake's default tables."""

    bronze: PeriodTable
    silver: PeriodTable
    kpis: PeriodTable

    @classmethod
    def of(cls, lake: Lake, service: Service) -> "ServiceTables":
        """Return the tables for `service`. Silver schemas differ only in their pickup and dropoff column names."""
        renames = _timestamp_column_mapping(service)
        fields = [
            StructField(renames.get(field.name, field.name), field.dataType)
            for field in SILVER_TRIPS.schema
        ]
        path = storage.join(lake.root, "silver", f"silver_{service.name}_trips")
        silver = (
            lake.silver
            if service == YELLOW
            else PeriodTable(lake.spark, path, StructType(fields))
        )
        kpis = lake.gold(
            replace(MONTHLY_KPIS, name=f"gold_monthly_{service.name}_kpis")
        )
        return cls(replace(lake.bronze, service=service.name), silver, kpis)


class _ClassifiedFile(NamedTuple):
    feed: str
    period: Period
    rows: DataFrame | None
    match: SchemaVersion | None
    reason: str | None


def load_services(
    lake: Lake, known_schemas: Sequence[SchemaVersion] = KNOWN_SCHEMAS
) -> DataFrame:
    """Load the latest schema version per service and month into bronze, silver and monthly KPIs.

    Overwrites those months and returns each file's outcome, which is also written to `<root>/landing_outcomes`.
    Files that are unreadable or match no known schema are rejected with a reason and do not block other files.
    """
    spark, run_id = lake.spark, new_run_id()
    partitions = [
        (zone.rpartition("/")[2], period, path)
        for zone in storage.find_paths(spark, lake.incoming, "[^._]*")
        for period, path in LandingZone(spark, zone).files().items()
    ]
    files = run_concurrently(
        spark,
        lambda partition: _classify_file(lake, *partition, known_schemas),
        partitions,
    )
    matched_files = sorted(
        (file for file in files if file.match), key=lambda file: file.match.version
    )
    latest_versions = {
        (file.match.service, file.period): file.match.version for file in matched_files
    }

    outcomes, files_by_service = [], {}
    for file in files:
        if not file.match:
            log.warning("Refused %s of %s: %s", file.period, file.feed, file.reason)
            outcome = (None, None, REFUSED, file.reason)
        elif (
            latest_version := latest_versions[file.match.service, file.period]
        ) > file.match.version:
            outcome = (
                file.match.service.name,
                file.match.version,
                SUPERSEDED,
                f"version {latest_version} has landed",
            )
        else:
            outcome = (file.match.service.name, file.match.version, LOADED, None)
            files_by_service.setdefault(file.match.service, []).append(file)
        outcomes.append((file.feed, file.period.year, file.period.month_text, *outcome))
    for service, service_files in files_by_service.items():
        _load_service_files(
            ServiceTables.of(lake, service), service, service_files, run_id
        )
    outcomes_path = storage.join(lake.root, "landing_outcomes")
    return replace_folder(
        create_local_df(spark, outcomes, _OUTCOME_SCHEMA).coalesce(1), outcomes_path
    )


def with_stored_metrics(
    outcomes: DataFrame, lake: Lake, services: Sequence[Service] = (YELLOW, GREEN)
) -> DataFrame:
    """Join each loaded file's outcome with the current silver and KPI metrics for its service and month."""
    join_keys = StructType([*struct(service_type=TEXT, status=TEXT), *PERIOD_FIELDS])
    metric_dfs = [
        create_local_df(lake.spark, [], StructType([*join_keys, *_METRIC_FIELDS]))
    ]
    for service in services:
        tables = ServiceTables.of(lake, service)
        if tables.silver.exists():
            # Average in seconds: durations are whole seconds, which sum exactly, unlike fractional minutes.
            avg_duration = expr(
                "avg(rint(trip_duration_minutes * 60)) / 60 AS avg_duration_minutes"
            )
            metrics = (
                tables.silver.read()
                .groupBy(*PERIOD)
                .agg(count("*").alias("silver_rows"), avg_duration)
            )
            metrics = metrics.join(tables.kpis.read(), list(PERIOD))
            metric_dfs.append(
                metrics.select(
                    lit(service.name), lit(LOADED), *PERIOD, *_METRIC_FIELDS.names
                )
            )
    return outcomes.join(union_all(metric_dfs), join_keys.names, "left").select(
        *outcomes.columns, *_METRIC_FIELDS.names
    )


def _classify_file(
    lake: Lake,
    feed: str,
    period: Period,
    path: str,
    known_schemas: Sequence[SchemaVersion],
) -> _ClassifiedFile:
    try:
        df = read_file(lake.spark, path)
    except (Py4JJavaError, PySparkException) as error:
        return _ClassifiedFile(
            feed,
            period,
            None,
            None,
            f"its schema cannot be read: {' '.join(str(error).splitlines()[:2])}",
        )
    actual = _field_signatures(df.schema)
    best_match = min(
        known_schemas,
        key=lambda known: (
            len(actual ^ _field_signatures(known.schema)),
            -known.version,
        ),
    )
    expected = _field_signatures(best_match.schema)
    if actual == expected:
        return _ClassifiedFile(feed, period, df, best_match, None)
    missing, extra = (
        ", ".join(sorted(fields)) or "nothing"
        for fields in (expected - actual, actual - expected)
    )
    reason = f"against {best_match.service.name} version {best_match.version}, it lacks {missing} and adds {extra}"
    return _ClassifiedFile(feed, period, None, None, reason)


def _load_service_files(
    tables: ServiceTables,
    service: Service,
    files: Sequence[_ClassifiedFile],
    run_id: str,
) -> None:
    periods = sorted({file.period for file in files})
    renames = _timestamp_column_mapping(service)
    dfs = [file.rows.withColumns(period_literals(file.period)) for file in files]
    tables.bronze.write(
        union_with_schema_merge([with_lineage(df, service.name, run_id) for df in dfs]),
        periods=periods,
    )
    canonical_names = {source: canonical for canonical, source in renames.items()}
    trips = union_all(
        [
            to_silver(scan.withColumnsRenamed(canonical_names))
            for scan in tables.bronze.scans(periods)
        ]
    )
    tables.silver.write(trips.withColumnsRenamed(renames), periods=periods)
    tables.kpis.write(
        monthly_kpis(tables.silver.read_periods(periods)), periods=periods
    )


def _field_signatures(schema: StructType) -> set[str]:
    return {f"{field.name} {field.dataType.simpleString()}" for field in schema}


def _timestamp_column_mapping(service: Service) -> dict[str, str]:
    return {PICKUP: service.pickup, DROPOFF: service.dropoff}
