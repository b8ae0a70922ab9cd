"""The landing zone, which holds raw monthly files as delivered. Jobs never modify a month that has landed."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake.errors import MissingPeriodsError
from farelake.functions.months import period_from, period_literals
from farelake.periods import Period
from farelake.schemas import INT, struct
from farelake.session import run_concurrently
from farelake.sources import storage

FOLDER_FIELDS = struct(year=INT, month=INT)
FOLDER_YEAR, FOLDER_MONTH = FOLDER_FIELDS.names


@dataclass(frozen=True)
class LandingZone:
    """The raw files of one feed, partitioned as `<path>/year=2023/month=01/`.

    A monthly *file* is all the Parquet data in that month's directory: one or more part files with matching types.
    """

    spark: SparkSession
    path: str

    def files(self) -> dict[Period, str]:
        """Return the directory of each available month, ordered by period."""
        return storage.list_period_folders(
            self.spark, self.path, FOLDER_YEAR, FOLDER_MONTH
        )

    def require(self, periods: Sequence[Period]) -> dict[Period, str]:
        """Return the directories for `periods`, or raise `MissingPeriodsError` listing all missing periods."""
        available_paths = self.files()
        missing = [period for period in periods if period not in available_paths]
        if missing:
            raise MissingPeriodsError(self.path, missing)
        return {period: available_paths[period] for period in periods}

    def scans(self, periods: Sequence[Period]) -> list[DataFrame]:
        """Read `periods` as one scan per distinct file schema, adding the period columns."""
        paths = self.require(periods)
        period_dfs = dict(
            zip(
                paths,
                run_concurrently(
                    self.spark, partial(read_file, self.spark), paths.values()
                ),
            )
        )
        periods_by_schema: dict[StructType, list[Period]] = {}
        for period, df in period_dfs.items():
            periods_by_schema.setdefault(df.schema, []).append(period)

        scans = []
        for schema, schema_periods in periods_by_schema.items():
            # Partition columns would shadow source columns with the same name.
            if any(name.lower() in FOLDER_FIELDS.names for name in schema.names):
                scans += [
                    period_dfs[period].withColumns(period_literals(period))
                    for period in schema_periods
                ]
            else:
                reader = self.spark.read.schema(
                    StructType([*schema, *FOLDER_FIELDS])
                ).option("basePath", self.path)
                scans.append(
                    with_folder_period(
                        reader.parquet(*[paths[period] for period in schema_periods])
                    )
                )
        return scans


def with_folder_period(df: DataFrame) -> DataFrame:
    """Replace the `year` and `month` partition columns with the period columns."""
    return df.withColumns(period_from(FOLDER_YEAR, FOLDER_MONTH)).drop(
        FOLDER_YEAR, FOLDER_MONTH
    )


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one monthly file, merging the schemas of its part files. Partition discovery is disabled."""
    return spark.read.parquet(path, recursiveFileLookup=True, mergeSchema=True)
