"""Merge vendor submissions (late trips, corrections and voids) into the stored trips.

A side table records the applied submissions, including voids. Every new submission is compared against it, so the
result does not depend on arrival order or on how submissions are split across calls or batches.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    expr,
    max_by,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from farelake.errors import MissingTableError
from farelake.functions import exact
from farelake.operators.conform import align
from farelake.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    prefilter_by_keys,
)
from farelake.periods import PERIOD, Period
from farelake.schemas import (
    BIGINT,
    PERIOD_FIELDS,
    TEXT,
    TRIP_COLUMNS,
    TRIP_KEY,
    WALL_CLOCK,
    YELLOW_FILE_SCHEMA,
    struct,
)
from farelake.session import create_local_df
from farelake.sources.scratch import checkpoint
from farelake.sources.storage import join
from farelake.sources.stored import (
    APPEND,
    PeriodTable,
    checkpoint_with_periods,
    collect_files_by_period,
    collect_periods,
    with_file_name,
)

log = logging.getLogger(__name__)

CORRECTION_KEY = (*PERIOD, *TRIP_KEY)
IS_VOID = "change_kind <=> 'void'"

# `submission_id` identifies a row's source submission; it is null for rows from the original delivery.
CORRECTED_TRIPS = StructType(
    [*PERIOD_FIELDS, *YELLOW_FILE_SCHEMA, *struct(submission_id=BIGINT)]
)
LOGGED_SUBMISSIONS = StructType(
    [*CORRECTED_TRIPS, *struct(received_at=WALL_CLOCK, change_kind=TEXT)]
)

_FILE_SCHEMA = StructType([*PERIOD_FIELDS, *struct(file_name=TEXT)])
_FILE_TOTALS_SCHEMA = StructType(
    [
        *_FILE_SCHEMA,
        *struct(
            total_trips=BIGINT, submitted_trips=BIGINT, amounts=exact.SUM_STATE_TYPE
        ),
    ]
)


class Merged(NamedTuple):
    """Merge metrics: rows inserted, existing rows replaced, existing rows deleted, and the affected periods."""

    inserted: int
    replaced: int
    deleted: int
    periods: list[Period]


def corrected_trips(spark: SparkSession, path: str) -> PeriodTable:
    """Return the merge target table at `path`."""
    return PeriodTable(spark, path, CORRECTED_TRIPS)


def store_trips(
    trips: DataFrame, path: str, periods: Sequence[Period] = ()
) -> PeriodTable:
    """Write the original trips to the merge target, overwriting their periods and any listed in `periods`.

    Submissions previously applied to those periods are reapplied.
    """
    table = corrected_trips(trips.sparkSession, path)
    table.write(align(trips, CORRECTED_TRIPS), periods=periods)
    if corrected_periods := _winners(table).periods():
        to_replay = sorted(
            {*corrected_periods} & {*(periods or collect_periods(trips))}
        )
        _apply_submissions(
            table,
            checkpoint(
                _number_latest_submissions(_winners(table).read_present(to_replay))
            ),
            to_replay,
        )
    return table


def latest_submissions(
    submissions: DataFrame, per: Sequence[str] = CORRECTION_KEY
) -> DataFrame:
    """Return the latest submission for each `per` key (by default, each trip), breaking ties by highest id."""
    order_cols = ("received_at", "submission_id")
    payload = F.struct(
        *order_cols,
        "change_kind",
        *[name for name in TRIP_COLUMNS if name not in TRIP_KEY],
    )
    latest = submissions.groupBy(*per).agg(
        max_by(payload, F.struct(*order_cols)).alias("winner")
    )
    return latest.select(*per, "winner.*")


def merge_submissions(table: PeriodTable, submissions: DataFrame) -> Merged:
    """Apply each trip's latest submission: a void deletes the trip's rows, and anything else is upserted.

    Only files containing an affected trip are rewritten. A submission no newer than one already merged is ignored.
    Applied submissions are recorded last, so an interrupted merge is safe to retry.
    """
    if not table.exists():
        raise MissingTableError(table.path)
    table.recover()
    latest, periods = checkpoint_with_periods(_number_latest_submissions(submissions))
    applied = _winners(table)
    if {*periods} & {*applied.periods()}:
        latest, periods = checkpoint_with_periods(
            _filter_newer_submissions(applied.read_present(periods), latest)
        )
    metrics = _apply_submissions(table, latest, periods)
    if periods:
        applied.write(
            align(latest, LOGGED_SUBMISSIONS).hint("rebalance", *PERIOD), APPEND
        )
    log.info(
        "Merged into %s: %d rows inserted, %d replaced, %d deleted",
        table.path,
        *metrics[:3],
    )
    return metrics


def restated_kpis(table: PeriodTable, periods: Sequence[Period]) -> DataFrame:
    """Return each merged period's trip count, count of trips from submissions, revenue and average amount.

    Per-file totals are cached in a side table, so only files added since the last call are scanned.
    Like the file listing, those totals are held in driver memory.
    """
    cache_table = PeriodTable(
        table.spark, join(table.path, "_file_totals"), _FILE_TOTALS_SCHEMA
    )
    current_files = {
        (period.year, period.month_text, name)
        for period in periods
        for name in table.files(period)
    }
    file_totals = [
        tuple(row)
        for row in cache_table.read_present(periods).collect()
        if row[:3] in current_files
    ]
    new_files: dict[Period, list[str]] = {}
    for *period, name in sorted(current_files - {row[:3] for row in file_totals}):
        new_files.setdefault(Period.of(*period), []).append(name)
    if new_files:
        by_file = with_file_name(table.read_files(new_files)).groupBy(
            *_FILE_SCHEMA.names
        )
        file_totals += by_file.agg(
            F.count("*"), F.count("submission_id"), exact.sum_state("total_amount")
        ).collect()
    totals_df = create_local_df(table.spark, file_totals, _FILE_TOTALS_SCHEMA).coalesce(
        1
    )
    cache_table.write(totals_df)
    monthly_totals = totals_df.groupBy(*PERIOD).agg(
        F.sum("total_trips").alias("total_trips"),
        F.sum("submitted_trips").alias("submitted_trips"),
        exact.add("amounts").alias("amounts"),
    )
    kpi_cols = {
        "total_revenue": exact.total("amounts", 2),
        "avg_total_amount": exact.mean("amounts", 2),
    }
    return monthly_totals.withColumns(kpi_cols).drop("amounts")


def _winners(table: PeriodTable) -> PeriodTable:
    return PeriodTable(table.spark, join(table.path, "_winners"), LOGGED_SUBMISSIONS)


def _number_latest_submissions(submissions: DataFrame) -> DataFrame:
    merge_cols = {"winner": monotonically_increasing_id(), "void": expr(IS_VOID)}
    return latest_submissions(submissions).withColumns(merge_cols)


def _filter_newer_submissions(applied: DataFrame, incoming: DataFrame) -> DataFrame:
    order_key = F.struct("received_at", "submission_id")
    last_applied = (
        prefilter_by_keys(applied, incoming, CORRECTION_KEY)
        .groupBy(*CORRECTION_KEY)
        .agg(F.max(order_key).alias("rival"))
    )
    joined = join_null_safe(incoming, last_applied, CORRECTION_KEY, "left")
    return joined.filter(col("rival").isNull() | (order_key > col("rival"))).drop(
        "rival"
    )


def _apply_submissions(
    table: PeriodTable, submissions: DataFrame, periods: list[Period]
) -> Merged:
    """Find matching rows with a single join on the key columns, then rewrite their files to replace or delete them."""
    if not periods:
        return Merged(0, 0, 0, [])
    # Rebalance by period; otherwise the new rows would add one small file per task and period.
    rows = align(submissions.filter("NOT void"), CORRECTED_TRIPS).hint(
        "rebalance", *PERIOD
    )
    match_counts = submissions.selectExpr("winner", "void", "0 AS hits")
    files = {}

    if existing := sorted({*periods} & {*table.periods()}):
        positions = _with_row_position(table.read_periods(existing)).select(
            *CORRECTION_KEY, "file_name", "file", "word", "bit"
        )
        keys = broadcast_if_small(submissions.select(*CORRECTION_KEY, "winner", "void"))
        matched = checkpoint(
            join_null_safe(positions, keys, CORRECTION_KEY).drop(*TRIP_KEY)
        )
        match_counts = match_counts.union(matched.selectExpr("winner", "void", "1"))
        files = collect_files_by_period(matched)
        if files:
            delete_masks = broadcast_if_small(
                matched.groupBy("file", "word").agg(bit_or("bit").alias("mask"))
            )
            target_rows = _with_row_position(table.read_files(files)).join(
                delete_masks, ["file", "word"], "left"
            )
            rows = (
                target_rows.filter("(coalesce(mask, 0) & bit) = 0")
                .select(*CORRECTED_TRIPS.names)
                .union(rows)
            )
    table.replace_files(files, rows)

    per_trip = match_counts.groupBy("winner", "void").agg(F.sum("hits").alias("hits"))
    counts = per_trip.selectExpr(
        "count_if(NOT void AND hits = 0)",
        "sum(if(void, 0, hits))",
        "sum(if(void, hits, 0))",
    )
    return Merged(*(count or 0 for count in counts.first()), periods)


def _with_row_position(scan: DataFrame) -> DataFrame:
    """Add each row's bitmap position: a `bit` in a 64-bit `word` of a `file`. Positions are far smaller than keys."""
    return with_file_name(scan).withColumns(
        {
            "file": xxhash64(*PERIOD, "file_name"),
            "word": expr("_metadata.row_index div 64"),
            "bit": expr("shiftleft(1L, int(_metadata.row_index % 64))"),
        }
    )
