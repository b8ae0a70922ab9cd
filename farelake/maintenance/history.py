"""SCD Type 2 trip history: every version of every trip with its validity interval, for point-in-time queries.

A void has no row in the history, but it consumes a version number and closes the previous version. All submissions are
therefore also kept in a separate log, from which a trip's versions are recomputed whenever it gets a new submission.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lead, lit, row_number
from pyspark.sql.types import StructType

from farelake.errors import MissingTableError
from farelake.functions import clock
from farelake.maintenance.corrections import CORRECTION_KEY, IS_VOID, LOGGED_SUBMISSIONS
from farelake.operators.conform import align
from farelake.operators.joins import broadcast_if_small, join_null_safe
from farelake.periods import PERIOD
from farelake.schemas import (
    BIGINT,
    INT,
    PERIOD_FIELDS,
    WALL_CLOCK,
    YELLOW_FILE_SCHEMA,
    struct,
)
from farelake.sources.scratch import checkpoint
from farelake.sources.storage import join
from farelake.sources.stored import (
    APPEND,
    PeriodTable,
    collect_files_by_period,
    collect_periods,
    with_file_name,
)

_VERSION_FIELDS = struct(
    version=INT,
    submission_id=BIGINT,
    valid_from=WALL_CLOCK,
    valid_to=WALL_CLOCK,
    ended_by=BIGINT,
)
TRIP_VERSIONS = StructType([*PERIOD_FIELDS, *YELLOW_FILE_SCHEMA, *_VERSION_FIELDS])


@dataclass(frozen=True)
class TripHistory:
    """The trip history table at `path`, partitioned by period."""

    spark: SparkSession
    path: str

    def start(self, trips: DataFrame) -> None:
        """Write the original trips as version 0, overwriting their periods, and reapply any logged submissions."""
        self._versions.write(align(trips, TRIP_VERSIONS).withColumn("version", lit(0)))
        if self._log.periods():
            self._renumber(self._log.read_present(collect_periods(trips)))

    def load(self, submissions: DataFrame) -> None:
        """Load submissions idempotently, in any order. Only files containing affected trips are rewritten.

        If interrupted, retry with the same submissions.
        """
        if not self._versions.exists():
            raise MissingTableError(self.path)
        self._versions.recover()
        incoming = checkpoint(
            align(submissions, LOGGED_SUBMISSIONS).distinct().hint("rebalance", *PERIOD)
        )
        self._log.write(incoming, APPEND)
        self._renumber(incoming)

    def read(self) -> DataFrame:
        """Return all trip versions."""
        return self._versions.read()

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the trips as of a wall-clock timestamp, including submissions received at exactly that time."""
        as_of_ts = clock.wall_clock(timestamp.isoformat(" "))
        has_started = col("valid_from").isNull() | (col("valid_from") <= as_of_ts)
        return self.read().filter(
            has_started & (col("valid_to").isNull() | (col("valid_to") > as_of_ts))
        )

    @property
    def _versions(self) -> PeriodTable:
        return PeriodTable(self.spark, self.path, TRIP_VERSIONS)

    @property
    def _log(self) -> PeriodTable:
        return PeriodTable(
            self.spark, join(self.path, "_submissions"), LOGGED_SUBMISSIONS
        )

    def _renumber(self, affected: DataFrame) -> None:
        """Rebuild the submitted versions of the `affected` trips, closing version 0 at each trip's first submission."""
        periods = collect_periods(affected)
        keys = broadcast_if_small(affected.select(*CORRECTION_KEY).distinct())
        logged = join_null_safe(
            self._log.read_present(periods), keys, CORRECTION_KEY, "left_semi"
        )
        versioned = checkpoint(
            _number_submissions(logged.dropDuplicates(["submission_id"]))
        )
        rows = align(versioned.filter(f"NOT ({IS_VOID})"), TRIP_VERSIONS).hint(
            "rebalance", *PERIOD
        )

        files = {}
        if existing := sorted({*periods} & {*self._versions.periods()}):
            stored_versions = with_file_name(self._versions.read_periods(existing))
            files = collect_files_by_period(
                join_null_safe(stored_versions, keys, CORRECTION_KEY, "left_semi")
            )
        if files:
            first_changes = versioned.filter("version = 1")
            first_changes = first_changes.selectExpr(
                *CORRECTION_KEY, "valid_from AS first_time", "submission_id AS first_id"
            )
            end_cols = {
                "valid_to": coalesce("first_time", "valid_to"),
                "ended_by": coalesce("first_id", "ended_by"),
            }
            target_rows = self._versions.read_files(files)
            target_rows = join_null_safe(
                target_rows, broadcast_if_small(first_changes), CORRECTION_KEY, "left"
            )
            target_rows = target_rows.filter(
                "version = 0 OR first_id IS NULL"
            ).withColumns(end_cols)
            rows = target_rows.select(*TRIP_VERSIONS.names).union(rows)
        self._versions.replace_files(files, rows)


def _number_submissions(submissions: DataFrame) -> DataFrame:
    """Assign each submission a `version` and validity interval. Windows are split by trip and hour to limit skew."""
    bucket_key = [*CORRECTION_KEY, "hour"]
    bucketed = submissions.withColumns(
        {
            "stamp": F.struct("received_at", "submission_id"),
            "hour": expr("unix_date(date(received_at)) * 24L + hour(received_at)"),
        }
    )
    trip_window = Window.partitionBy(*CORRECTION_KEY).orderBy("hour")
    bucket_stats = bucketed.groupBy(*bucket_key).agg(
        count("*").alias("count"), F.min("stamp").alias("first")
    )
    bucket_stats = bucket_stats.select(
        *bucket_key,
        (F.sum("count").over(trip_window) - col("count")).alias("before"),
        lead("first").over(trip_window).alias("next_first"),
    )
    bucket_window = Window.partitionBy(*bucket_key).orderBy("stamp")
    next_submission = coalesce(lead("stamp").over(bucket_window), "next_first")
    return join_null_safe(bucketed, bucket_stats, bucket_key).withColumns(
        {
            "version": col("before") + row_number().over(bucket_window),
            "valid_from": col("received_at"),
            "valid_to": next_submission["received_at"],
            "ended_by": next_submission["submission_id"],
        }
    )
