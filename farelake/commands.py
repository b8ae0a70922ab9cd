"""CLI command handlers. The method docstrings are used as help text."""

from argparse import Namespace
from collections.abc import Mapping
from dataclasses import dataclass
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from farelake.analyses import analyse
from farelake.catalog import table_queries
from farelake.config import Config
from farelake.lake import Lake
from farelake.maintenance import compaction, refiling, reissues, repeats, rollback
from farelake.models import demand, versions
from farelake.periods import PERIOD, Months, Period
from farelake.plans import bronze, catch_up, services, silver
from farelake.plans.full_run import run_all
from farelake.plans.gold import build_gold
from farelake.plans.inspection import inspect_landing
from farelake.plans.intake import land_downloads
from farelake.plans.reconciliation import layers_by_period, rows_per_period
from farelake.plans.verification import compare_layers
from farelake.quality.report import check_quality
from farelake.quality.screening import screen_trips
from farelake.reports.answers import export_answers
from farelake.reports.insights import run_insights
from farelake.reports.statements import run_sql
from farelake.sources.exports import Report, format_doubles
from farelake.sources.scratch import checkpoint
from farelake.streaming.feeds import await_all
from farelake.streaming.jobs import StreamingJobs


@dataclass(frozen=True)
class Commands:
    """One method per CLI command. `config` already includes the overrides from `options`."""

    spark: SparkSession
    config: Config
    options: Namespace

    def land(self) -> None:
        """Copy downloaded monthly files into the landing zone, skipping months that already exist."""
        _print_lists(land_downloads(self._lake, self.options.downloads)._asdict())

    def inspect(self) -> None:
        """Profile the landing files and compare their schemas."""
        for result_df in inspect_landing(
            self._lake, self.config.year, self.config.months
        ):
            self._show(result_df.orderBy(*PERIOD))

    def bronze(self) -> None:
        """Load landing files into bronze, for a single --month or an all-or-nothing batch of months."""
        year, options = self.config.year, self.options
        if options.month:
            print(
                bronze.ingest_month(
                    self._lake,
                    options.service,
                    year,
                    options.month,
                    options.mode,
                    options.source,
                )
            )
        elif options.source:
            raise ValueError("--source is the file of one month, so it needs --month")
        else:
            print(
                bronze.ingest_months(
                    self._lake, options.service, year, self.config.months, options.mode
                )
            )

    def silver(self) -> None:
        """Transform bronze into silver, for a single --month or an all-or-nothing batch of months."""
        if self.options.month:
            print(
                silver.transform_month(
                    self._lake, self.config.year, self.options.month, self.options.mode
                )
            )
        else:
            print(
                silver.transform_months(
                    self._lake, self.config.year, self.config.months, self.options.mode
                )
            )

    def quality(self) -> None:
        """Check silver against the quality rules and write the report. Defaults to all months of the year."""
        mode = self.options.mode
        run_id = self.options.run_id
        print(
            check_quality(
                self._lake,
                self.config.year,
                self._named_months,
                mode,
                run_id,
                self.config.all_rules,
            )
        )

    def gold(self) -> None:
        """Build the gold datasets from silver. Defaults to all months of the year."""
        print(
            build_gold(
                self._lake, self.config.year, self._named_months, self.options.mode
            )
        )

    def answers(self) -> None:
        """Show and export the two headline reports and the quality summary."""
        self._show_reports(
            export_answers(
                self._lake, self.config.year, write=not self.options.skip_write
            )
        )

    def insights(self) -> None:
        """Show and export the six insight reports."""
        self._show_reports(run_insights(self._lake, write=not self.options.skip_write))

    def run(self) -> None:
        """Run the full pipeline from landing files to exports. Safe to rerun after a failure."""
        print(
            run_all(
                self._lake,
                self.options.service,
                self.config.year,
                self.config.months,
                self.config.all_rules,
            )
        )

    def catch_up(self) -> None:
        """Load newly landed months, and rebuild silver, quality and gold only where they lag behind bronze."""
        _print_lists(catch_up.catch_up(self._lake, self.config.all_rules)._asdict())

    def load_services(self) -> None:
        """Load each file in the mixed landing zone into its service's layers and show its load status."""
        self._show(services.load_services(self._lake).orderBy("source_table", *PERIOD))

    def roll_back(self) -> None:
        """Roll back an ingestion run in every layer and restore the data it overwrote."""
        self._show(
            rollback.roll_back_run(
                self._lake, self.options.run_id, self.config.all_rules
            )
        )

    def status(self) -> None:
        """Show whether silver and gold are up to date for each month."""
        self._show(catch_up.check_freshness(self._lake).orderBy(*PERIOD))

    def reconcile(self) -> None:
        """Show row counts per layer and month."""
        self._show(layers_by_period(self._lake).orderBy(*PERIOD))

    def verify(self) -> None:
        """Compare silver and gold values with bronze and fail on any mismatch. Defaults to all months of the year."""
        comparison_df = compare_layers(self._lake, self.config.year, self._named_months)
        mismatches_df = checkpoint(
            comparison_df.filter("NOT (silver_matches AND gold_matches AND kpis_match)")
        )
        if not mismatches_df.isEmpty():
            self._show(mismatches_df.orderBy(*PERIOD, "pickup_date"))
            raise ValueError(
                "Silver or gold does not match bronze; rebuild the months shown"
            )
        print("Silver and gold match bronze")

    def sql(self) -> None:
        """Run SQL on the gold and quality views."""
        self._show(run_sql(self._lake, self.options.statement, self.config.year))

    def compare(self) -> None:
        """Diff a republished file against a bronze month, showing unchanged, removed and added rows per day."""
        self._show(
            reissues.compare_with_bronze(
                self._lake, self._period, self.options.file
            ).orderBy("pickup_date")
        )

    def quarantine(self) -> None:
        """Write valid and rule-violating silver trips separately, and show quarantined counts per month."""
        screened = screen_trips(
            self._lake.silver.read(), self._lake.root, self.config.all_rules
        )
        self._show(rows_per_period(screened.quarantine, "quarantined").orderBy(*PERIOD))

    def deduplicate(self) -> None:
        """Write deduplicated bronze trips and show their counts per month."""
        deduped_table = repeats.store_distinct_trips(
            bronze.read_typed(self._lake), self._lake.root
        )
        self._show(
            rows_per_period(deduped_table.read(), "distinct_trips").orderBy(*PERIOD)
        )

    def refile(self) -> None:
        """Write silver trips partitioned by pickup month and show how late the records arrived."""
        by_pickup_month = refiling.partition_by_pickup_month(
            self._lake.silver.read(), self._lake.root
        )
        self._show(
            refiling.arrival_delays(by_pickup_month).orderBy(*PERIOD, "pickup_month")
        )

    def compact(self) -> None:
        """Compact a layer's fragmented monthly partitions into files of the target size."""
        layer = getattr(self._lake, self.options.layer)
        for period, file_counts in compaction.compact(
            layer, self.options.target_bytes
        ).items():
            print(
                f"{period}: {file_counts.before} files before, {file_counts.after} after"
            )

    def follow(self) -> None:
        """Start or resume a streaming job. Defaults to ingesting landing files into bronze and silver."""
        jobs = StreamingJobs(
            self._lake, self.options.every, self.options.files_per_batch
        )
        await_all(getattr(jobs, self.options.stream)())

    def analyse(self) -> None:
        """Run an audit or analysis on the lake's trips. Defaults to all months of the year."""
        self._deliver(
            analyse(
                self._lake, self.options.analysis, self.config.year, self._named_months
            )
        )

    def train(self) -> None:
        """Train a new model version on all bronze months before the given month and save it."""
        print(versions.train_version(self._lake, self.options.model, self._period))

    def score(self) -> None:
        """Score a month with the latest model version not trained on it, then save and evaluate the predictions."""
        print(versions.score_month(self._lake, self.options.model, self._period))

    def forecast(self) -> None:
        """Forecast one week's pickups for every zone and hour."""
        trips = bronze.read_typed(self._lake)
        options = self.options
        self._deliver(
            demand.forecast_week(
                trips, self._lake.zones(), options.history_start, options.week_start
            )
        )

    def query(self) -> None:
        """Run an analysis, audit or model on a directory of consolidated tables."""
        query = table_queries()[self.options.name]
        root_kwargs = (
            {"root": self.config.root} if "root" in signature(query).parameters else {}
        )
        self._deliver(query(self.spark, self.options.data_dir, **root_kwargs))

    @property
    def _lake(self) -> Lake:
        return self.config.lake(self.spark)

    @property
    def _named_months(self) -> Months | None:
        return [self.options.month] if self.options.month else self.options.months

    @property
    def _period(self) -> Period:
        return Period.of(self.config.year, self.options.month)

    def _deliver(self, df: DataFrame) -> None:
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            self._show(df)

    def _show(self, df: DataFrame) -> None:
        format_doubles(df).show(self.options.show, truncate=False)

    def _show_reports(self, reports: Mapping[str, Report]) -> None:
        for name, report in reports.items():
            print(name)
            self._show(report.sorted())


def _print_lists(lists: Mapping[str, list]) -> None:
    for name, entries in lists.items():
        print(f"{name.replace('_', ' ')}: {', '.join(map(str, entries)) or 'none'}")
