"""Storage layout of the data lake."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farelake.schemas import QUALITY_REPORT, SILVER_TRIPS, YELLOW, Dataset
from farelake.sources import scratch
from farelake.sources.landing import LandingZone
from farelake.sources.storage import join
from farelake.sources.stored import PeriodTable


@dataclass(frozen=True)
class Lake:
    """The lake's layers under a single data root. Each `*_path` field overrides a default location.

    <root>/landing/yellow/year=2023/month=01/            raw monthly files
    <root>/landing/submissions/year=2023/month=01/       vendor corrections, partitioned by the month they apply to
    <root>/landing/incoming/<feed>/year=2023/month=01/   files of any service, for `plans.services`
    <root>/landing/taxi_zones/                           zone lookup table
    <root>/bronze/                                       raw rows with lineage columns
    <root>/silver/silver_yellow_trips/                   enriched trips with a fixed schema
    <root>/gold/<dataset>/                               trip detail and KPIs
    <root>/gold/quality/quality_yellow_trips_report/     failures per month and rule
    <root>/gold/scores/<model>/                          trips with model predictions
    <root>/exports/<report>/                             CSV reports
    <root>/models/<name>/, <root>/progress/<stream>/     saved models and streaming checkpoints
    """

    spark: SparkSession
    root: str
    landing_path: str | None = None
    bronze_path: str | None = None
    silver_path: str | None = None
    gold_path: str | None = None
    quality_path: str | None = None
    export_path: str | None = None
    zones_path: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Lake":
        """Return the lake at `root`, or an empty one in the cluster's shared scratch directory if no root is given."""
        return cls(spark, root or scratch.new_scratch_path(spark, "lake"))

    @property
    def landing(self) -> LandingZone:
        """The landing zone for raw monthly files."""
        return LandingZone(self.spark, join(self._landing_folder, YELLOW.name))

    @property
    def submissions(self) -> LandingZone:
        """The landing zone for late trips, corrections and withdrawals that vendors submit after month close."""
        return LandingZone(self.spark, join(self._landing_folder, "submissions"))

    @property
    def incoming(self) -> str:
        """The directory for feeds whose service and schema version are inferred from their files."""
        return join(self._landing_folder, "incoming")

    def zones(self) -> DataFrame:
        """Read the zone lookup table."""
        return self.spark.read.parquet(
            self.zones_path or join(self._landing_folder, "taxi_zones")
        )

    @property
    def bronze(self) -> PeriodTable:
        """The bronze table: all source rows and columns, plus lineage. Each month retains its ingestion schema."""
        path = self.bronze_path or join(self.root, "bronze")
        return PeriodTable(
            self.spark, path, service=YELLOW.name, run_column="ingestion_run_id"
        )

    @property
    def silver(self) -> PeriodTable:
        """The silver table: all bronze rows conformed to a fixed schema."""
        path = self.silver_path or join(self.root, "silver", SILVER_TRIPS.name)
        return PeriodTable(self.spark, path, SILVER_TRIPS.schema)

    def gold(self, dataset: Dataset) -> PeriodTable:
        """Return the gold table for `dataset`."""
        return PeriodTable(
            self.spark, join(self._gold_folder, dataset.name), dataset.schema
        )

    @property
    def quality_report(self) -> PeriodTable:
        """The table of failures per month and quality rule, covering one or more runs."""
        path = self.quality_path or join(
            self._gold_folder, "quality", QUALITY_REPORT.name
        )
        return PeriodTable(self.spark, path, QUALITY_REPORT.schema, YELLOW.name)

    @property
    def exports(self) -> str:
        """The CSV export directory."""
        return self.export_path or join(self.root, "exports")

    def model(self, name: str) -> str:
        """Return the directory of a saved model."""
        return join(self.root, "models", name)

    def scores(self, model_name: str) -> PeriodTable:
        """Return the table of scored trips and predictions for a model."""
        return PeriodTable(self.spark, join(self._gold_folder, "scores", model_name))

    def progress(self, stream_name: str) -> str:
        """Return the checkpoint directory for a stream."""
        return join(self.root, "progress", stream_name)

    @property
    def _landing_folder(self) -> str:
        return self.landing_path or join(self.root, "landing")

    @property
    def _gold_folder(self) -> str:
        return self.gold_path or join(self.root, "gold")
