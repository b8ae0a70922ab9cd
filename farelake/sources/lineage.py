"""Lineage columns that trace a stored row back to its source file and ingestion run."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

LINEAGE_COLUMNS = ("source_file", "ingestion_timestamp", "ingestion_run_id")


def new_run_id() -> str:
    """Generate a unique run ID."""
    return str(uuid.uuid4())


def with_lineage(df: DataFrame, service: str, run_id: str) -> DataFrame:
    """Add the service and lineage columns. `df` must come directly from a file scan."""
    return df.withColumns(
        {
            "service_type": lit(service),
            "source_file": col("_metadata.file_path"),
            "ingestion_timestamp": current_timestamp(),
            "ingestion_run_id": lit(run_id),
        }
    )
