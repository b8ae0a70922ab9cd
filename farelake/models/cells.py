"""Training cells: trips aggregated into one row per combination of feature values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farelake.sources.scratch import checkpoint_and_measure


def weighted_cells(cells_df: DataFrame) -> DataFrame:
    """Checkpoint the cells and add their `trips` count as `weight`, so every trip is weighted equally."""
    checkpointed_df, metrics = checkpoint_and_measure(cells_df, trips=F.sum("trips"))
    if not metrics["trips"]:
        raise ValueError("There are no rows to learn from")
    return checkpointed_df.withColumn("weight", col("trips").cast("double"))
