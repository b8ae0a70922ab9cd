"""Tables with idempotent writes for `foreachBatch` sinks, so micro-batches are safe to replay.

Each table is tied to one query's checkpoint and uses its batch IDs. A micro-batch that reads a journal scans
earlier entries only for the months it affects.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from farelake.periods import PERIOD, Period
from farelake.schemas import BIGINT, struct
from farelake.session import create_local_df
from farelake.sources import storage
from farelake.sources.parquet import replace_folder, write_partitions
from farelake.sources.stored import OVERWRITE, PeriodTable


@dataclass(frozen=True)
class Journal:
    """An append-only table, laid out as `<path>/reference_year=2023/reference_month=01/batch=7/`.

    A replay overwrites its own folders and no others. The period comes first, so that a batch never has to list the
    folders of the months that it does not concern.
    """

    path: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the partitions for `batch_id` with `df`, rebalancing to avoid small files."""
        batch_df = (
            df.select(*self.schema.names)
            .hint("rebalance", *PERIOD)
            .withColumn("batch", lit(batch_id))
        )
        write_partitions(batch_df, self.path, *PERIOD, "batch", mode=OVERWRITE)

    def entries(self, spark: SparkSession, periods: Sequence[Period]) -> DataFrame:
        """Read the rows for `periods`, including the `batch` column with the ID of the batch that wrote them."""
        return self._table(spark).read_present(periods)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, without the `batch` column."""
        return self.entries(spark, self._table(spark).periods()).drop("batch")

    def _table(self, spark: SparkSession) -> PeriodTable:
        return PeriodTable(
            spark, self.path, StructType([*self.schema, *struct(batch=BIGINT)])
        )


@dataclass(frozen=True)
class RunningState:
    """A small state table that each micro-batch derives from the previous batch's state.

    Only the last batch is ever replayed, so alternating between two directories is enough.
    """

    path: str
    schema: StructType

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Return the previous batch's state, or an empty DataFrame for the first batch."""
        if batch_id == 0:
            return create_local_df(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(self._folder(batch_id - 1))

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write `df` as the state after `batch_id`, and read it back."""
        return replace_folder(df.select(*self.schema.names), self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return storage.join(self.path, "odd_batch" if batch_id % 2 else "even_batch")
