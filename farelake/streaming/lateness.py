"""Daily trip counts that store late-arriving rows separately instead of dropping them.

Spark's watermark is unsuitable: it silently drops late rows, and a single timestamp decades in the future would close
every daily window. Here, only pickups within their source file's month advance the high-water mark.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farelake.functions import clock
from farelake.functions.months import PICKED_UP_IN_PERIOD
from farelake.operators.joins import broadcast_if_small
from farelake.periods import PERIOD
from farelake.schemas import (
    BIGINT,
    DATE,
    PERIOD_FIELDS,
    PICKUP,
    WALL_CLOCK,
    YELLOW_FILE_SCHEMA,
    struct,
)
from farelake.session import create_local_df
from farelake.sources.parquet import replace_folder
from farelake.sources.scratch import checkpoint
from farelake.sources.storage import exists, join
from farelake.sources.stored import collect_periods
from farelake.streaming.feeds import for_each_batch
from farelake.streaming.journal import Journal, RunningState

_IN_PERIOD_PICKUP = f"IF({PICKED_UP_IN_PERIOD}, {PICKUP}, NULL)"
_DAILY_TRIPS_SCHEMA = struct(pickup_date=DATE, on_time_trips=BIGINT, late_trips=BIGINT)


@dataclass(frozen=True)
class DailyTrips:
    """The daily trip count job and its tables, stored under `folder`."""

    spark: SparkSession
    folder: str
    allowed_hours: int = 24

    def follow(self, trips: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that counts trips per day. Monthly files must arrive in period order.

        A row is late if its pickup is more than `allowed_hours` before the latest pickup across all earlier files. The
        high-water mark is tracked per file, so results are the same whether a batch has several months or part of one.
        """
        return for_each_batch(
            trips, self._count_batch, join(self.folder, "progress"), every
        )

    def counts(self) -> DataFrame:
        """Return the on-time and late trip counts per pickup date."""
        if not exists(self.spark, self._counts_path):
            return create_local_df(self.spark, [], _DAILY_TRIPS_SCHEMA)
        return self.spark.read.schema(_DAILY_TRIPS_SCHEMA).parquet(self._counts_path)

    def late_rows(self) -> DataFrame:
        """Return the full records of late-arriving trips."""
        return self._late_rows.read(self.spark)

    @property
    def _counts_path(self) -> str:
        return join(self.folder, "daily_trips")

    @property
    def _late_rows(self) -> Journal:
        return Journal(
            join(self.folder, "late_rows"),
            StructType([*YELLOW_FILE_SCHEMA, *PERIOD_FIELDS]),
        )

    @property
    def _arrivals(self) -> RunningState:
        """Running counts per file and day. The `latest_pickup` column persists the high-water mark."""
        schema = StructType(
            [*PERIOD_FIELDS, *_DAILY_TRIPS_SCHEMA, *struct(latest_pickup=WALL_CLOCK)]
        )
        return RunningState(join(self.folder, "arrivals"), schema)

    def _count_batch(self, trips: DataFrame, batch_id: int) -> None:
        """Count all trips as on time in one scan, then store the late ones in a second scan and adjust the counts."""
        group_cols = (*PERIOD, clock.pickup_date().alias("pickup_date"))
        batch_counts = checkpoint(
            trips.groupBy(*group_cols).agg(
                count("*").alias("on_time_trips"),
                lit(0).alias("late_trips"),
                F.max(expr(_IN_PERIOD_PICKUP)).alias("latest_pickup"),
            )
        )
        running_counts = self._arrivals.before(self.spark, batch_id).unionByName(
            batch_counts
        )
        trips_with_cutoff = trips.join(
            broadcast_if_small(self._cutoffs(running_counts)), list(PERIOD)
        )
        self._late_rows.write(
            trips_with_cutoff.filter(col(PICKUP) < col("cutoff")), batch_id
        )

        late_df = self._late_rows.entries(
            self.spark, collect_periods(batch_counts)
        ).filter(col("batch") == batch_id)
        adjustments = late_df.select(
            *group_cols, lit(-1).alias("on_time_trips"), lit(1).alias("late_trips")
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("on_time_trips", "late_trips")
        ]
        grouped = running_counts.unionByName(
            adjustments, allowMissingColumns=True
        ).groupBy(*PERIOD, "pickup_date")
        state = self._arrivals.write(
            grouped.agg(*sum_exprs, F.max("latest_pickup").alias("latest_pickup")),
            batch_id,
        )
        replace_folder(state.groupBy("pickup_date").agg(*sum_exprs), self._counts_path)

    def _cutoffs(self, running_counts: DataFrame) -> DataFrame:
        """Compute the cutoff for each monthly file. Pickups before the cutoff are late."""
        earlier_files = Window.orderBy(*PERIOD).rowsBetween(
            Window.unboundedPreceding, -1
        )
        cutoff = F.max(F.max("latest_pickup")).over(earlier_files) - make_dt_interval(
            hours=lit(self.allowed_hours)
        )
        return running_counts.groupBy(*PERIOD).agg(cutoff.alias("cutoff"))
