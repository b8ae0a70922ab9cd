"""Parquet tables partitioned by period, used as the storage for every layer."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, first
from pyspark.sql.types import StructType

from farelake.errors import (
    MissingPeriodsError,
    MissingTableError,
    UnfinishedChangeError,
)
from farelake.functions.months import in_periods, is_period_sql
from farelake.operators.conform import union_with_schema_merge
from farelake.periods import MONTH, PERIOD, YEAR, Months, Period, select_periods
from farelake.schemas import INT, TEXT, struct
from farelake.session import for_partitioned_write, create_local_df, run_concurrently
from farelake.sources import storage
from farelake.sources.parquet import write_partitions
from farelake.sources.scratch import checkpoint_and_measure
from farelake.sources.swaps import Swap, recover_swaps, list_pending_swaps

log = logging.getLogger(__name__)

OVERWRITE, APPEND = WRITE_MODES = ("overwrite", "append")

_PARTITION_TYPES = struct(service_type=TEXT, reference_year=INT, reference_month=TEXT)
_STREAM_METADATA_DIR = "_spark_metadata"
_OVERWRITTEN_DIR = "_overwritten"

# Selected file names, grouped by period.
FilesByPeriod = Mapping[Period, Sequence[str]]


class WriteResult(NamedTuple):
    """Row counts for a write: the total and the count for each requested period."""

    rows: int
    by_period: dict[Period, int]

    @property
    def by_month(self) -> dict[str, int]:
        """Row counts by two-digit month, for a write within a single year."""
        return {
            period.month_text: row_count for period, row_count in self.by_period.items()
        }


class OverwrittenSnapshot(NamedTuple):
    """A directory holding a period's data from before the run `by_run` overwrote it."""

    folder: str
    by_run: str


def validate_write_mode(mode: str) -> None:
    """Raise `ValueError` if the write mode is not supported."""
    if mode not in WRITE_MODES:
        raise ValueError(
            f"The write mode must be {' or '.join(WRITE_MODES)}, not {mode!r}"
        )


def idempotent_write_mode(mode: str) -> str:
    """Validate `mode` but always return overwrite, because multi-month runs must be idempotent."""
    validate_write_mode(mode)
    if mode == APPEND:
        log.warning(
            "A multi-month run cannot append without doubling rows when repeated; it overwrites instead"
        )
    return OVERWRITE


@dataclass(frozen=True)
class PeriodTable:
    """A Parquet table partitioned by period. Concurrent writers are not supported.

    If `service` is set, the table is partitioned by service first and this object represents that service's partition.
    If `schema` is not set, it is inferred per period and widened to a common schema on read.
    If `run_column` is set, an overwrite archives the old files under the new rows' run ID, so it can be rolled back.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    service: str | None = None
    run_column: str | None = None

    @property
    def partition_columns(self) -> tuple[str, ...]:
        """The columns that the table is partitioned by."""
        return ("service_type", *PERIOD) if self.service else PERIOD

    def folder(self, period: Period) -> str:
        """Return the partition directory for `period`."""
        return storage.join(self._service_folder, _partition_subpath(period))

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return storage.exists(self.spark, self.path)

    def periods(
        self, year: int | None = None, months: Months | None = None
    ) -> list[Period]:
        """List the stored periods in order, optionally filtered by `year` and `months`."""
        self._require_settled()
        return select_periods(
            storage.list_period_folders(self.spark, self._service_folder, YEAR, MONTH),
            year,
            months,
        )

    def require(self, periods: Sequence[Period]) -> None:
        """Check that `periods` are stored, or raise `MissingPeriodsError` listing all missing periods."""
        stored_periods = self.periods()
        missing = [period for period in periods if period not in stored_periods]
        if missing:
            raise MissingPeriodsError(self.path, missing)

    def require_no_batch_files(self) -> None:
        """Fail if batch jobs wrote this table: once a streaming metadata log exists, readers ignore unlisted files."""
        if self.periods() and not self._is_stream_output():
            raise ValueError(
                f"{self.path} was written by batch jobs; a stream needs a folder of its own"
            )

    def read(self, year: int | None = None, months: Months | None = None) -> DataFrame:
        """Read the table, optionally filtered by `year` and `months`. Missing months return no rows."""
        return self.read_periods(self.periods(year, months))

    def read_periods(self, periods: Sequence[Period]) -> DataFrame:
        """Read the given stored periods without scanning other partitions."""
        return union_with_schema_merge(self.scans(periods))

    def read_present(self, periods: Sequence[Period]) -> DataFrame:
        """Read `periods`, skipping any that are missing. With a declared schema, the table need not exist yet."""
        existing = [period for period in self.periods() if period in periods]
        return (
            self.read_periods(existing)
            if existing
            else create_local_df(self.spark, [], self._schema_at(self.path))
        )

    def files(self, period: Period) -> dict[str, int]:
        """Return the name and size of each data file in `period`."""
        return storage.list_data_files(self.spark, self.folder(period))

    def read_files(self, files: FilesByPeriod) -> DataFrame:
        """Read the given files. At least one is required, and all must have the same schema."""
        paths = [
            storage.join(self.folder(period), name)
            for period, names in files.items()
            for name in names
        ]
        return self._scan(paths, self.schema_of(next(iter(files))))

    def scans(self, periods: Sequence[Period]) -> list[DataFrame]:
        """Read the given stored periods as one scan per distinct schema."""
        if not self.exists():
            raise MissingTableError(self.path)
        self._require_settled()
        if self._is_stream_output():
            # Only the sink's metadata log at the table root distinguishes committed files from failed attempts.
            df = self._scan([self.path], self._schema_at(self.path)).filter(
                in_periods(periods)
            )
            return [
                df.filter(col("service_type") == self.service) if self.service else df
            ]
        if not periods:
            return [create_local_df(self.spark, [], self._schema_at(self.path))]
        schemas = (
            [self.schema] * len(periods)
            if self.schema
            else run_concurrently(self.spark, self.schema_of, periods)
        )
        paths_by_schema: dict[StructType, list[str]] = {}
        for period, schema in zip(periods, schemas):
            paths_by_schema.setdefault(schema, []).append(self.folder(period))
        return [self._scan(paths, schema) for schema, paths in paths_by_schema.items()]

    def schema_of(self, period: Period) -> StructType:
        """Return the schema of a stored period, including partition columns."""
        return self._schema_at(self.folder(period))

    def stored_columns(self, periods: Sequence[Period]) -> set[str]:
        """Return the columns physically present in all `periods`. A declared schema reads missing columns as null."""
        if not self.exists():
            raise MissingTableError(self.path)
        schemaless_table = replace(self, schema=None)
        if periods and not self._is_stream_output():
            schemas = run_concurrently(self.spark, schemaless_table.schema_of, periods)
            return set.intersection(*[set(schema.names) for schema in schemas])
        if not storage.has_data(self.spark, self.path):
            return set(self._schema_at(self.path).names)
        columns = set(schemaless_table._schema_at(self.path).names)
        # Readers of this table cannot determine a period for files outside the partition directories.
        return columns if self.periods() else columns - set(PERIOD)

    def create_view(self, name: str) -> None:
        """Create or replace the temporary view `name` over the table. No data is read or written."""
        if not self.exists():
            raise MissingTableError(self.path)
        self._require_settled()
        schema_ddl = self._schema_at(self.path).toDDL()
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW `{name}` ({schema_ddl}) USING parquet OPTIONS (path :path)",
            {"path": self.path},
        )

    def write(
        self, df: DataFrame, mode: str = OVERWRITE, periods: Sequence[Period] = ()
    ) -> WriteResult:
        """Write `df` and count its rows in a single Spark job, without a shuffle.

        An overwrite replaces only the periods present in `df`, regardless of the session's partition overwrite mode.
        Each of `periods` gets its own row count, and an overwrite truncates those that have no rows in `df`.
        """
        validate_write_mode(mode)
        self._prepare_change()
        if self.run_column and mode == OVERWRITE and self.periods():
            return self._overwrite_with_history(df, periods)
        return self._write(df, mode, periods)

    def rewrite(
        self,
        df: DataFrame,
        periods: Sequence[Period],
        restored: Sequence[OverwrittenSnapshot] = (),
    ) -> WriteResult:
        """Replace `periods` with rows derived from this same table. Periods left with no rows are dropped.

        Spark commits an overwrite by deleting a partition and then moving in its replacement, so a crash in between
        would lose the only copy. This uses one `Swap` instead, which also removes `restored` snapshots from history.
        """
        swap = self._new_swap()
        result = self._stage(swap, df, APPEND, periods)
        self._exchange_folders(swap, periods)
        for snapshot in restored:
            swap.retire(
                snapshot.folder.removeprefix(storage.join(self._service_folder, ""))
            )
        swap.commit()
        return result

    def replace_files(self, files: FilesByPeriod, *dfs: DataFrame) -> WriteResult:
        """Replace `files` with the contents of `dfs` in a single `Swap`, leaving all other files unchanged.

        Each DataFrame is written with its own schema.
        """
        swap = self._new_swap()
        result = WriteResult(sum(self._stage(swap, df, APPEND).rows for df in dfs), {})
        staging_table = self._staged_in(swap)
        for period, names in files.items():
            for name in names:
                swap.retire(storage.join(_partition_subpath(period), name))
        for period in staging_table.periods():
            for name in staging_table.files(period):
                swap.publish(storage.join(_partition_subpath(period), name))
        swap.commit()
        return result

    def withdraw(self, periods: Sequence[Period]) -> None:
        """Remove the partitions for `periods` from the table."""
        swap = self._new_swap()
        if set(periods) & set(self.periods()):
            self._exchange_folders(swap, periods)
            swap.commit()

    def history(self) -> dict[Period, list[OverwrittenSnapshot]]:
        """Return the snapshots archived by past overwrites of each period, oldest first."""
        snapshots_by_period: dict[Period, list[OverwrittenSnapshot]] = {}
        for path in storage.find_paths(
            self.spark, self._service_folder, f"{_OVERWRITTEN_DIR}/*/*"
        ):
            period, name = path.split("/")[-2:]
            snapshot_dir = storage.join(
                self._service_folder, _OVERWRITTEN_DIR, period, name
            )
            snapshot = OverwrittenSnapshot(
                snapshot_dir, unquote(name.partition("-")[2])
            )
            snapshots_by_period.setdefault(Period.of(*period.split("-")), []).append(
                snapshot
            )
        return snapshots_by_period

    def recover(self) -> None:
        """Complete any interrupted commit whose data was fully staged. Call this before reading for a rewrite."""
        recover_swaps(self.spark, self._service_folder)

    @property
    def _service_folder(self) -> str:
        return (
            storage.join(self.path, f"service_type={self.service}")
            if self.service
            else self.path
        )

    def _is_stream_output(self) -> bool:
        return storage.exists(self.spark, storage.join(self.path, _STREAM_METADATA_DIR))

    def _schema_at(self, path: str) -> StructType:
        if self.schema is not None:
            return self.schema
        if not (
            storage.exists(self.spark, path) and storage.has_data(self.spark, path)
        ):
            raise MissingTableError(path)
        inferred_schema = self.spark.read.parquet(path).schema
        data_fields = [
            field
            for field in inferred_schema
            if field.name not in self.partition_columns
        ]
        return StructType(
            data_fields + [_PARTITION_TYPES[name] for name in self.partition_columns]
        )

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        # Explicit partition types prevent the month from being inferred as a number.
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df if df.columns == schema.names else df.to(schema.toNullable())

    def _write(
        self, df: DataFrame, mode: str, periods: Sequence[Period]
    ) -> WriteResult:
        observation = Observation()
        count_exprs = [
            expr(f"count_if({is_period_sql(period)}) AS `{period}`")
            for period in periods
        ]
        observed_df = for_partitioned_write(df).observe(
            observation, F.count("*").alias("rows"), *count_exprs
        )
        write_partitions(observed_df, self.path, *self.partition_columns, mode=mode)
        counts = observation.get
        result = WriteResult(
            counts["rows"], {period: counts[str(period)] for period in periods}
        )
        if mode == OVERWRITE:
            for period, count in result.by_period.items():
                if count == 0:
                    empty_df = df.drop(*self.partition_columns).limit(0)
                    empty_df.write.mode(OVERWRITE).parquet(self.folder(period))
        log.info("Wrote %d rows to %s (%s)", result.rows, self.path, mode)
        return result

    def _require_settled(self) -> None:
        if list_pending_swaps(self.spark, self._service_folder):
            raise UnfinishedChangeError(self.path)

    def _prepare_change(self) -> None:
        if self._is_stream_output():
            raise ValueError(
                f"{self.path} is written by a stream; readers would not see what a batch job changes"
            )
        self.recover()

    def _new_swap(self) -> Swap:
        self._prepare_change()
        return Swap(self.spark, self._service_folder)

    def _staged_in(self, swap: Swap) -> "PeriodTable":
        return PeriodTable(self.spark, swap.new_files)

    def _stage(
        self, swap: Swap, df: DataFrame, mode: str, periods: Sequence[Period] = ()
    ) -> WriteResult:
        return self._staged_in(swap)._write(
            df.drop("service_type") if self.service else df, mode, periods
        )

    def _exchange_folders(
        self,
        swap: Swap,
        periods: Sequence[Period],
        archive_paths: Mapping[Period, str] | None = None,
    ) -> None:
        staged_periods = self._staged_in(swap).periods()
        for period in sorted({*periods, *staged_periods}):
            if storage.exists(self.spark, self.folder(period)):
                swap.retire(
                    _partition_subpath(period), to=(archive_paths or {}).get(period)
                )
        for period in staged_periods:
            swap.publish(_partition_subpath(period))

    def _overwrite_with_history(
        self, df: DataFrame, periods: Sequence[Period]
    ) -> WriteResult:
        swap = self._new_swap()
        observation = Observation()
        history = self.history()
        df = for_partitioned_write(df).observe(
            observation, first(self.run_column).alias("run")
        )
        result = self._stage(swap, df, OVERWRITE, periods)
        run_id = quote(observation.get.get("run") or "", safe="")
        names = {
            period: f"{len(history.get(period, ())):06d}-{run_id}"
            for period in self.periods()
        }
        archive_paths = {
            period: storage.join(_OVERWRITTEN_DIR, str(period), name)
            for period, name in names.items()
        }
        self._exchange_folders(swap, periods, archive_paths)
        swap.commit()
        return result


def collect_periods(df: DataFrame) -> list[Period]:
    """Collect the distinct periods in `df`, in order. The result is small: at most one entry per calendar month."""
    return sorted(Period.of(*row) for row in df.select(*PERIOD).distinct().collect())


def checkpoint_with_periods(df: DataFrame) -> tuple[DataFrame, list[Period]]:
    """Checkpoint `df` and collect its distinct periods (see `collect_periods`) in the same job."""
    checkpointed_df, metrics = checkpoint_and_measure(
        df, periods=collect_set(F.struct(*PERIOD))
    )
    return checkpointed_df, sorted(
        Period.of(*period) for period in metrics["periods"] or ()
    )


def with_file_name(df: DataFrame) -> DataFrame:
    """Add a `file_name` column. `df` must come directly from a file scan."""
    return df.withColumn("file_name", col("_metadata.file_name"))


def collect_files_by_period(df: DataFrame) -> dict[Period, list[str]]:
    """Collect the distinct `file_name` values in `df` by period. The result is bounded by the scan's file listing."""
    files_by_period: dict[Period, list[str]] = {}
    for *period, name in sorted(df.select(*PERIOD, "file_name").distinct().collect()):
        files_by_period.setdefault(Period.of(*period), []).append(name)
    return files_by_period


def _partition_subpath(period: Period) -> str:
    return f"{YEAR}={period.year}/{MONTH}={period.month_text}"
