"""Exactly-once streaming ingestion of landing files into the bronze and silver tables."""

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farelake.lake import Lake
from farelake.operators.conform import require_columns
from farelake.plans.inspection import LandingFile, describe_files
from farelake.plans.silver import to_silver
from farelake.schemas import SILVER_TRIPS, YELLOW, YELLOW_FILE_SCHEMA
from farelake.sources.lineage import new_run_id, with_lineage
from farelake.streaming.feeds import start_file_sink, read_file_stream

# Type widenings that Spark's Parquet reader applies on read.
_WIDENINGS = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
    "date": ("timestamp_ntz",),
    "timestamp": ("timestamp_ntz",),
}


def stream_landing_to_silver(
    lake: Lake,
    schema: StructType = YELLOW_FILE_SCHEMA,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start and return the landing-to-bronze and bronze-to-silver streaming queries.

    Both use Spark's file sink, whose metadata log commits each micro-batch atomically. The queries then own the two
    tables: batch jobs can read them, but not write to them. Without a trigger interval (`every`), the bronze query
    processes all available files before the silver query starts.
    """
    require_columns(schema.names, YELLOW.required, SILVER_TRIPS.name)
    # Validate the existing files too, because a declared column missing from a file would be read as null.
    for file in describe_files(lake.spark, {YELLOW.name: lake.landing}):
        require_columns(
            file.schema.names, YELLOW.required, f"{SILVER_TRIPS.name} ({file.period})"
        )
        _require_compatible_schema(file, schema)
    lake.bronze.require_no_batch_files()
    lake.silver.require_no_batch_files()

    ingested_df = with_lineage(
        read_file_stream(lake.landing, schema, files_per_batch),
        YELLOW.name,
        new_run_id(),
    )
    bronze_query = start_file_sink(
        ingested_df, lake.bronze, lake.progress("bronze"), every
    )
    if not every:
        bronze_query.awaitTermination()

    partition_cols = lake.bronze.partition_columns
    reordered_df = ingested_df.select(
        *[name for name in ingested_df.columns if name not in partition_cols],
        *partition_cols,
    )
    bronze_df = lake.spark.readStream.schema(reordered_df.schema).parquet(
        lake.bronze.path
    )
    return [
        bronze_query,
        start_file_sink(
            to_silver(bronze_df), lake.silver, lake.progress("silver"), every
        ),
    ]


def _require_compatible_schema(file: LandingFile, schema: StructType) -> None:
    expected_types = {
        field.name.lower(): field.dataType.simpleString() for field in schema
    }
    mismatches = [
        f"{name} is {dtype}, not {expected_types[name.lower()]}"
        for name, dtype in sorted(file.fields)
        if dtype != "void"
        and expected_types.get(name.lower(), dtype)
        not in (dtype, *_WIDENINGS.get(dtype, ()))
    ]
    if mismatches:
        raise ValueError(
            f"A stream cannot read {file.path}, where {'; '.join(mismatches)}. Load it with a batch job"
        )
