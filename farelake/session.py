"""SparkSession utilities. Jobs use the caller's session, and their results do not depend on its configuration."""

import sys
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance settings that do not affect results. Values already set on the session take precedence. They are set and
# unset while other threads may be running jobs, so only settings that are safe to change at any time belong here.
JOB_SETTINGS = {
    # Also the minimum split size. Trips compress so well that the 4 MB default leaves cores idle on a single month.
    "spark.sql.files.openCostInBytes": "512k",
    # Sketch aggregates have a few hundred groups per task; by default Spark falls back to sorting after 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

# A task sees only a few periods, so it can keep a writer open for each instead of sorting by period, which takes a
# quarter of the write time and spills on large splits. This must not change while the session is running a write.
_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# Default settings for sessions created by `start_session`.
STARTUP_SETTINGS = {
    **JOB_SETTINGS,
    **_WRITE_SETTINGS,
    # Trip data is a third smaller than with the default codec, at about the same write time.
    "spark.sql.parquet.compression.codec": "zstd",
    # Scheduled jobs should not open a web UI port unless configured to.
    "spark.ui.enabled": "false",
    # A long-running stream would otherwise fill the shared directory with checkpoints from old batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs ten JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONCURRENT_JOBS = 8

# Number of running jobs that rely on each (session, setting) pair set by this module.
_setting_ref_counts: Counter[tuple[str, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()


def start_session(
    app_name: str, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Return the active session, or create one with `settings` merged over the startup settings."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply `settings` to the clone, leaving the original session unaffected."""
    # Unlike `newSession`, a clone keeps the settings, views and listeners that the caller has added.
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def for_partitioned_write(rows: DataFrame) -> DataFrame:
    """Bind `rows` to a session that writes partitions without sorting, unless that setting is already configured."""
    return (
        _with_session_settings(rows, _WRITE_SETTINGS)
        if _get_unset_keys(rows.sparkSession, _WRITE_SETTINGS)
        else rows
    )


@contextmanager
def spread(rows: DataFrame, tasks: int) -> Iterator[DataFrame]:
    """Yield `rows` with scans and shuffles split into about `tasks` partitions or more for jobs inside the block."""
    spark = rows.sparkSession
    scan_partitions = max(tasks, spark.sparkContext.defaultParallelism)
    shuffle_partitions = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # File splits follow the settings of the session that created the scan.
    with tuned(spark, {"spark.sql.files.minPartitionNum": str(scan_partitions)}):
        yield _with_session_settings(
            rows, {"spark.sql.shuffle.partitions": str(shuffle_partitions)}
        )


@contextmanager
def tuned(
    spark: SparkSession, settings: Mapping[str, str] = JOB_SETTINGS
) -> Iterator[None]:
    """Apply any `settings` not already set on the session, and unset them when the last job using them finishes."""
    session_id = spark._jsparkSession.sessionUUID()
    with _setting_ref_counts_lock:
        unset_keys = _get_unset_keys(spark, settings)
        refs = [
            (session_id, key)
            for key in settings
            if key in unset_keys or (session_id, key) in _setting_ref_counts
        ]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        _setting_ref_counts.update(refs)
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            _setting_ref_counts.subtract(refs)
            for _, key in refs:
                if not _setting_ref_counts[session_id, key]:
                    del _setting_ref_counts[session_id, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        # Wrap each call separately: a wrapper holds a single copy of the caller's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def make_executor_function(function: Callable, **kwargs: object) -> Callable:
    """Bind `kwargs` to `function` for use with `applyInArrow` and similar APIs.

    The function and its module's helpers are pickled by value, so executors do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return lambda group: function(group, **kwargs)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _with_session_settings(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    spark = rows.sparkSession
    view_name = f"farelake_{uuid.uuid4().hex}"
    # Without the no-op filter, dropping the view would also uncache `rows`.
    rows.where("true").createTempView(view_name)
    try:
        return clone_session(spark, settings).table(view_name)
    finally:
        spark.catalog.dropTempView(view_name)


def _get_unset_keys(spark: SparkSession, keys: Iterable[str]) -> list[str]:
    return [key for key in keys if spark.conf.get(key, None) is None]
