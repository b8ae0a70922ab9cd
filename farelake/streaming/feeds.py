"""Helpers for reading a landing zone as a stream and running streaming queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from farelake.schemas import SUBMISSION_FILE_SCHEMA, YELLOW_FILE_SCHEMA
from farelake.session import for_partitioned_write, tuned
from farelake.sources.landing import FOLDER_FIELDS, LandingZone, with_folder_period
from farelake.sources.stored import PeriodTable


def read_file_stream(
    landing_zone: LandingZone, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Stream new files with the given `schema`, deriving the period columns from their partition directories."""
    reader = landing_zone.spark.readStream.schema(StructType([*schema, *FOLDER_FIELDS]))
    # By default, Spark ignores files last modified more than a week before the newest file seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return with_folder_period(reader.parquet(landing_zone.path))


def read_trip_stream(
    landing_zone: LandingZone, files_per_batch: int | None = None
) -> DataFrame:
    """Read yellow taxi trips as a stream."""
    return read_file_stream(landing_zone, YELLOW_FILE_SCHEMA, files_per_batch)


def read_submission_stream(
    landing_zone: LandingZone, files_per_batch: int | None = None
) -> DataFrame:
    """Read vendor submissions (late trips, corrections and withdrawals) as a stream."""
    return read_file_stream(landing_zone, SUBMISSION_FILE_SCHEMA, files_per_batch)


def start_file_sink(
    df: DataFrame, table: PeriodTable, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Append each micro-batch to `table` through Spark's file sink, using concurrent writers to avoid a sort.

    The sink reads that setting on every batch, so the query runs in a cloned session unless the caller's has it set.
    """
    df = for_partitioned_write(df)
    writer = (
        df.writeStream.format("parquet")
        .partitionBy(*table.partition_columns)
        .option("path", table.path)
    )
    return _start_query(df.sparkSession, writer, checkpoint_dir, interval)


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Call `handler` on each micro-batch. For an aggregation, a batch holds the new totals of the updated groups."""
    return _start_query(
        df.sparkSession,
        df.writeStream.outputMode("update").foreachBatch(handler),
        checkpoint_dir,
        interval,
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all `queries` to terminate. If one fails, stop the others and raise its error."""
    active_queries = queries
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start or resume a query. It triggers every `interval` (e.g. '1 minute') if given, or stops once caught up."""
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with tuned(spark):
        return writer.option("checkpointLocation", checkpoint_dir).start()
