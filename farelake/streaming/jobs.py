"""Streaming job definitions, configured with a lake's storage paths."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farelake.lake import Lake
from farelake.maintenance.corrections import corrected_trips
from farelake.session import clone_session
from farelake.sources.landing import LandingZone
from farelake.sources.storage import join
from farelake.sources.stored import PeriodTable
from farelake.streaming import aggregates, submissions, zone_demand
from farelake.streaming.feeds import read_submission_stream, read_trip_stream
from farelake.streaming.ingestion import stream_landing_to_silver
from farelake.streaming.lateness import DailyTrips

STREAM_NAMES = (
    "layers",
    "monthly_kpis",
    "quality",
    "zone_demand",
    "daily_trips",
    "first_deliveries",
    "corrections",
)

# Each micro-batch commits one state store per shuffle partition. The stateful queries hold only one entry per month,
# so they need far fewer partitions than a session tuned for shuffling full trip records.
_STATE_PARTITIONS = 2


@dataclass(frozen=True)
class StreamingJobs:
    """Each method listed in `STREAM_NAMES` starts or resumes one job and returns its streaming queries.

    With a trigger interval (`every`) such as '1 minute', a job keeps polling for new files. Otherwise, it stops after
    processing all available files.
    """

    lake: Lake
    every: str | None = None
    files_per_batch: int | None = None
    state_partitions: int = _STATE_PARTITIONS

    def layers(self) -> list[StreamingQuery]:
        """Ingest landing files into bronze and silver with exactly-once semantics."""
        return stream_landing_to_silver(
            self.lake, files_per_batch=self.files_per_batch, every=self.every
        )

    def monthly_kpis(self) -> list[StreamingQuery]:
        """Incrementally update the gold monthly KPIs."""
        return [
            aggregates.stream_monthly_kpis(
                self._trips_for_state(), self.lake, self.every
            )
        ]

    def quality(self) -> list[StreamingQuery]:
        """Incrementally update the data quality report for the twelve standard rules."""
        return [
            aggregates.stream_quality_report(
                self._trips_for_state(), self.lake, self.every
            )
        ]

    def zone_demand(self) -> list[StreamingQuery]:
        """Incrementally update pickups and revenue per zone over one-hour sliding windows."""
        trips = read_trip_stream(self.lake.landing, self.files_per_batch)
        return [
            zone_demand.stream_zone_demand(
                trips, self.lake.zones(), self.lake, self.every
            )
        ]

    def daily_trips(self) -> list[StreamingQuery]:
        """Update the daily trip counts in `daily_tables` and store late-arriving rows separately."""
        return [
            self.daily_tables.follow(
                read_trip_stream(self.lake.landing, self.files_per_batch), self.every
            )
        ]

    def first_deliveries(self) -> list[StreamingQuery]:
        """Deduplicate vendor submissions, appending each to `delivered_submissions` exactly once."""
        return [
            submissions.stream_deduplicated_submissions(
                self._submissions(), self._folder("first_deliveries"), self.every
            )
        ]

    def corrections(self) -> list[StreamingQuery]:
        """Merge vendor submissions into `corrected_trips`, and restate the monthly KPIs.

        Each start first rebuilds the corrected trips for months that are new or have changed in bronze.
        """
        trips = self.corrected_trips
        kpis = self.lake.gold(submissions.RESTATED_KPIS)
        job_dir = self._folder("corrections")
        submissions.rebase_corrections(self.lake, trips, kpis, job_dir)
        return [
            submissions.stream_corrections(
                self._submissions(), trips, kpis, job_dir, self.every
            )
        ]

    @property
    def daily_tables(self) -> DailyTrips:
        """The daily count and late-arriving row tables."""
        return DailyTrips(self.lake.spark, self._folder("daily"))

    @property
    def delivered_submissions(self) -> DataFrame:
        """All submissions received so far, deduplicated."""
        return submissions.submission_journal(self._folder("first_deliveries")).read(
            self.lake.spark
        )

    @property
    def corrected_trips(self) -> PeriodTable:
        """The trips table with all submissions received so far merged in."""
        return corrected_trips(self.lake.spark, self._folder("corrected_trips"))

    def _folder(self, name: str) -> str:
        return join(self.lake.root, name)

    def _submissions(self) -> DataFrame:
        return read_submission_stream(self.lake.submissions, self.files_per_batch)

    def _trips_for_state(self) -> DataFrame:
        """Read the trip stream in a cloned session that uses `state_partitions` state store partitions."""
        session = clone_session(
            self.lake.spark,
            {"spark.sql.shuffle.partitions": str(self.state_partitions)},
        )
        return read_trip_stream(
            LandingZone(session, self.lake.landing.path), self.files_per_batch
        )
