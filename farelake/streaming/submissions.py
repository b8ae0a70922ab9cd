"""Streaming jobs for vendor submissions: late trips, corrections and voids."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farelake.lake import Lake
from farelake.maintenance.corrections import (
    CORRECTED_TRIPS,
    merge_submissions,
    restated_kpis,
    store_trips,
)
from farelake.periods import PERIOD, Period
from farelake.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    PERIOD_FIELDS,
    SUBMISSION_FILE_SCHEMA,
    TEXT,
    Dataset,
    struct,
)
from farelake.session import create_local_df
from farelake.sources.storage import exists, join, read_text, write_text
from farelake.sources.stored import PeriodTable, collect_periods
from farelake.streaming.feeds import for_each_batch
from farelake.streaming.journal import Journal

RESTATED_KPIS = Dataset(
    "gold_restated_monthly_kpis",
    struct(
        reference_year=INT,
        reference_month=TEXT,
        total_trips=BIGINT,
        submitted_trips=BIGINT,
        total_revenue=DOUBLE,
        avg_total_amount=DOUBLE,
    ),
)


def submission_journal(job_dir: str) -> Journal:
    """Return the journal of deduplicated submissions stored under `job_dir`."""
    return Journal(
        join(job_dir, "submissions"),
        StructType([*SUBMISSION_FILE_SCHEMA, *PERIOD_FIELDS]),
    )


def stream_deduplicated_submissions(
    submissions: DataFrame, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each submission to `submission_journal(job_dir)` exactly once, however late its duplicates arrive.

    The output doubles as the deduplication state: each batch is anti-joined against the stored IDs for its periods.
    Streaming `dropDuplicates` would keep every ID in executor state indefinitely, or drop late rows with a watermark.
    """
    journal = submission_journal(job_dir)

    def append_new_submissions(batch_df: DataFrame, batch_id: int) -> None:
        seen_df = journal.entries(
            batch_df.sparkSession, collect_periods(batch_df)
        ).filter(col("batch") < batch_id)
        journal.write(
            batch_df.dropDuplicates(["submission_id"]).join(
                seen_df, "submission_id", "left_anti"
            ),
            batch_id,
        )

    return for_each_batch(
        submissions, append_new_submissions, join(job_dir, "progress"), every
    )


def stream_corrections(
    submissions: DataFrame,
    trips: PeriodTable,
    kpis: PeriodTable,
    job_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into the `trips` table, and restate `kpis` for the affected periods.

    Each submission is compared with the latest one recorded for its trip. An out-of-order submission therefore cannot
    overwrite a newer one or undo a void, and replaying a batch is idempotent.
    """
    trips.recover()
    kpi_periods = kpis.periods()
    _restate_kpis(
        trips, kpis, [period for period in trips.periods() if period not in kpi_periods]
    )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        merge_submissions(trips, batch_df)
        # A replay has nothing left to merge, but the first attempt may have failed before updating the KPIs.
        _restate_kpis(trips, kpis, collect_periods(batch_df))

    return for_each_batch(submissions, merge_batch, join(job_dir, "progress"), every)


def rebase_corrections(
    lake: Lake, trips: PeriodTable, kpis: PeriodTable, job_dir: str
) -> list[Period]:
    """Rebuild each month of `trips` that is new or has changed in bronze, and reapply its submissions.

    The bronze manifest is written last, so a retry after a failure reprocesses the same months. Returns those months.
    """
    spark = lake.spark
    manifest_path = join(job_dir, "bronze.json")
    if not trips.exists():
        trips.write(create_local_df(spark, [], CORRECTED_TRIPS))
    if not lake.bronze.periods():
        return []
    stats_df = (
        lake.bronze.read()
        .groupBy(*PERIOD)
        .agg(count("*"), F.max(unix_micros("ingestion_timestamp")))
    )
    current = {str(Period.of(*row[:2])): list(row[2:]) for row in stats_df.collect()}
    previous = (
        json.loads(read_text(spark, manifest_path))
        if exists(spark, manifest_path)
        else {}
    )
    changed = [
        period
        for period in lake.bronze.periods()
        if current.get(str(period)) != previous.get(str(period))
    ]
    if changed:
        store_trips(lake.bronze.read_periods(changed), trips.path, changed)
        _restate_kpis(trips, kpis, changed)
        write_text(spark, manifest_path, json.dumps(current))
    return changed


def _restate_kpis(
    trips: PeriodTable, kpis: PeriodTable, periods: Sequence[Period]
) -> None:
    if periods:
        kpis.write(restated_kpis(trips, periods), periods=periods)
