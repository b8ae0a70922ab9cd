"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from farelake.session import tuned
from farelake.sources import storage
from farelake.sources.parquet import replace_folder

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

Stage = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session, whose executors share its disk, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] not in ("local", "local-cluster"):
            raise ValueError(
                f"Set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="farelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for use when the caller gives no output path."""
    return storage.join(
        get_shared_folder(spark), "farelake", f"{label}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory and return the checkpointed DataFrame."""
    get_shared_folder(rows.sparkSession)
    with tuned(rows.sparkSession):
        return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint `rows` and compute aggregate `metrics` in the same job. Metrics default to 0 for empty input."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    metric_values = observation.get
    return checkpointed_df, {name: metric_values.get(name) or 0 for name in metrics}


def staged(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the shared directory and read them back.

    A checkpoint inherits the planner's size estimate, which explodes over iterative self-joins. A materialized table
    reports its actual size.
    """
    return replace_folder(rows, new_scratch_path(rows.sparkSession, "staged"))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `staged` whose intermediate tables are deleted when the block exits."""
    staging_dir = storage.ManagedFolder(
        spark, storage.join(get_shared_folder(spark), "farelake")
    )
    try:
        yield lambda rows: replace_folder(
            rows, storage.join(staging_dir.path, uuid.uuid4().hex)
        )
    finally:
        staging_dir.discard()
