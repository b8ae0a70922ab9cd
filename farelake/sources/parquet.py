"""Parquet writers that do not depend on the session's partition overwrite mode."""

import secrets

from pyspark.sql import DataFrame

from farelake.session import for_partitioned_write, tuned


def write_partitions(
    rows: DataFrame, path: str, *partition_columns: str, mode: str
) -> None:
    """Append to or overwrite the partitions present in `rows`, leaving all other partitions unchanged."""
    # Use a unique attempt ID: an append commits everything in `_temporary/<attempt>`, even files from a killed job.
    attempt_options = {"mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)}
    rows = for_partitioned_write(rows)
    with tuned(rows.sparkSession):
        rows.write.options(partitionOverwriteMode="dynamic", **attempt_options).parquet(
            path, mode, list(partition_columns)
        )


def replace_folder(rows: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    """Overwrite all of `path` with `rows` and read them back with the original types and column order."""
    output_df = for_partitioned_write(rows) if partition_columns else rows
    with tuned(output_df.sparkSession):
        output_df.write.option("partitionOverwriteMode", "static").parquet(
            path, "overwrite", list(partition_columns)
        )
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.to(rows.schema.toNullable()) if partition_columns else stored_df
