"""A layered Parquet lake and analytics for monthly taxi-trip files, on Apache Spark."""

from farelake.lake import Lake
from farelake.periods import Period

__all__ = ["Lake", "Period"]
