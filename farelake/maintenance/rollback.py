"""Roll back an ingestion run across all layers.

Bronze keeps a snapshot of any data that a run overwrites. A rollback deletes the run's rows, restores those snapshots,
and refreshes the downstream layers for the affected months. Rows added by later runs are preserved. If there is nothing
to restore, only files containing the run's rows are replaced, so undoing a small append does not rewrite whole months.
"""

import json
from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from farelake.functions.months import in_periods, period_literals
from farelake.lake import Lake
from farelake.operators.conform import union_all, union_with_schema_merge
from farelake.periods import PERIOD, Period
from farelake.plans.catch_up import check_trip_freshness
from farelake.plans.gold import GOLD_DATASETS, refresh_gold
from farelake.plans.silver import transform_periods
from farelake.quality.report import check_periods
from farelake.quality.rules import TRIP_RULES, Rules
from farelake.schemas import (
    BIGINT,
    GOLD_TRIPS,
    HOURLY_KPIS,
    MONTHLY_KPIS,
    PERIOD_FIELDS,
    struct,
)
from farelake.session import create_local_df, run_concurrently
from farelake.sources import storage
from farelake.sources.stored import (
    OverwrittenSnapshot,
    PeriodTable,
    collect_files_by_period,
    with_file_name,
)

_RUN_ID_COLUMN = "ingestion_run_id"
_REPORT_SCHEMA = StructType(
    [*PERIOD_FIELDS, *struct(rows_removed=BIGINT, rows_restored=BIGINT)]
)
_NOTES = "_rolled_back"
_CHANGES = "changes.json"
_DECIDED = "decided"


def roll_back_run(lake: Lake, run_id: str, rules: Rules = TRIP_RULES) -> DataFrame:
    """Roll back a run and return the removed and restored row counts per period. Other periods are not modified.

    The plan is persisted before it is applied, so the rollback is idempotent: resuming or repeating it yields the same
    state and report. If a later run overwrote this one, rolling that run back too does not restore this run's rows.
    """
    bronze = lake.bronze
    downstream_tables = [
        lake.silver,
        *map(lake.gold, GOLD_DATASETS),
        lake.quality_report,
    ]
    for table in (bronze, *downstream_tables):
        table.recover()
    plan_dir = storage.join(bronze.path, _NOTES, f"run-{quote(run_id, safe='')}")
    rolled_back_ids = _rolled_back_runs(bronze)
    if run_id not in rolled_back_ids:
        changes = _plan_rollback(bronze, run_id, rolled_back_ids | {run_id})
        storage.write_text(
            lake.spark, storage.join(plan_dir, _CHANGES), json.dumps(changes)
        )
        storage.write_text(lake.spark, storage.join(plan_dir, _DECIDED), "")

    changes = json.loads(
        storage.read_text(lake.spark, storage.join(plan_dir, _CHANGES))
    )
    periods = [Period.of(*change[:2]) for change in changes]
    _roll_back_bronze(bronze, periods, rolled_back_ids | {run_id})
    remaining_periods = [period for period in bronze.periods() if period in periods]
    for table in downstream_tables:
        table.withdraw(
            [period for period in periods if period not in remaining_periods]
        )
    if remaining_periods:
        restored_periods = {
            Period.of(*period) for *period, _, rows_restored in changes if rows_restored
        }
        _roll_back_trip_layers(
            lake, remaining_periods, restored_periods, rolled_back_ids | {run_id}
        )
        check_periods(lake, remaining_periods, rules=rules)
        refresh_gold(lake, remaining_periods, datasets=[MONTHLY_KPIS, HOURLY_KPIS])
    return create_local_df(lake.spark, changes, _REPORT_SCHEMA)


def _rolled_back_runs(bronze: PeriodTable) -> set[str]:
    marker_paths = storage.find_paths(
        bronze.spark, bronze.path, f"{_NOTES}/*/{_DECIDED}"
    )
    return {unquote(path.split("/")[-2].removeprefix("run-")) for path in marker_paths}


def _plan_rollback(
    bronze: PeriodTable, run_id: str, rolled_back_ids: set[str]
) -> list[tuple]:
    """Return a (year, month, rows_removed, rows_restored) report row for each affected period."""
    history = bronze.history()
    is_target_run = col(_RUN_ID_COLUMN) == run_id
    removed_counts = _count(
        [scan.filter(is_target_run) for scan in bronze.scans(bronze.periods())]
        if bronze.periods()
        else []
    )
    to_restore = {
        period: snapshots
        for period in history
        if (snapshots := _backups_to_restore(history[period], rolled_back_ids))
    }
    if not removed_counts and not any(
        snapshot.by_run == run_id
        for period_snapshots in history.values()
        for snapshot in period_snapshots
    ):
        snapshot_dfs = [
            _read_backup(bronze, period, snapshot)
            for period, period_snapshots in history.items()
            for snapshot in period_snapshots
        ]
        if not _count([df.filter(is_target_run) for df in snapshot_dfs]):
            raise ValueError(
                f"{bronze.path} knows of no run {run_id!r}; nothing was changed"
            )
    restored_counts = _count(
        [
            _exclude_runs(_read_backup(bronze, period, snapshot), rolled_back_ids)
            for period, period_snapshots in to_restore.items()
            for snapshot in period_snapshots
        ]
    )
    periods = sorted({*removed_counts, *to_restore})
    return [
        (
            period.year,
            period.month_text,
            removed_counts.get(period, 0),
            restored_counts.get(period, 0),
        )
        for period in periods
    ]


def _roll_back_bronze(
    bronze: PeriodTable, periods: Sequence[Period], rolled_back_ids: set[str]
) -> None:
    history = bronze.history()
    existing_periods = bronze.periods()
    to_restore = {
        period: snapshots
        for period in periods
        if (snapshots := _backups_to_restore(history.get(period, []), rolled_back_ids))
    }
    _drop_runs(
        bronze,
        [period for period in periods if period not in to_restore],
        rolled_back_ids,
    )
    dfs_by_schema: dict[str, dict[Period, DataFrame]] = {}
    for period in to_restore:
        dfs = [
            _read_backup(bronze, period, snapshot) for snapshot in to_restore[period]
        ]
        dfs += bronze.scans([period]) if period in existing_periods else []
        dfs = [_exclude_runs(df, rolled_back_ids) for df in dfs]
        if len(dfs) > 1:
            # Skip batches with no remaining rows so their columns and types do not affect the merged schema.
            dfs = [df for df in dfs if not df.isEmpty()] or dfs
        merged_df = union_with_schema_merge(dfs)
        dfs_by_schema.setdefault(merged_df.schema.simpleString(), {})[
            period
        ] = merged_df
    for dfs_by_period in dfs_by_schema.values():
        restored_snapshots = [
            snapshot for period in dfs_by_period for snapshot in to_restore[period]
        ]
        bronze.rewrite(
            union_all(list(dfs_by_period.values())),
            list(dfs_by_period),
            restored_snapshots,
        )


def _roll_back_trip_layers(
    lake: Lake,
    periods: Sequence[Period],
    restored_periods: set[Period],
    rolled_back_ids: set[str],
) -> None:
    """Sync silver and the gold trips table with bronze. Only restored or stale months are rebuilt."""
    gold_trips = lake.gold(GOLD_TRIPS)
    for table in (lake.silver, gold_trips):
        _drop_runs(
            table,
            [period for period in periods if period not in restored_periods],
            rolled_back_ids,
        )
    freshness_rows = check_trip_freshness(lake).filter(in_periods(periods)).collect()
    current_in_silver = {
        Period.of(*row[:2]) for row in freshness_rows if row.silver_current
    } - restored_periods
    current_in_gold = {
        Period.of(*row[:2]) for row in freshness_rows if row.gold_current
    } - restored_periods
    if stale_periods := [
        period for period in periods if period not in current_in_silver
    ]:
        transform_periods(lake, stale_periods)
    if stale_periods := [period for period in periods if period not in current_in_gold]:
        refresh_gold(lake, stale_periods, datasets=[GOLD_TRIPS])
    # Recreate the view because its file listing is cached at creation time.
    gold_trips.create_view(GOLD_TRIPS.name)


def _drop_runs(
    table: PeriodTable, periods: Sequence[Period], run_ids: set[str]
) -> None:
    """Delete the rows of `run_ids` from `periods`, rewriting only affected files and dropping empty partitions."""
    existing_periods = [period for period in table.periods() if period in periods]
    if not existing_periods:
        return
    scans = table.scans(existing_periods)
    lineage_df = union_all(
        [
            with_file_name(scan).select(*PERIOD, "file_name", _RUN_ID_COLUMN)
            for scan in scans
        ]
    )
    remaining_counts = _count([_exclude_runs(lineage_df, run_ids)])
    affected_files = {
        period: period_files
        for period, period_files in collect_files_by_period(
            lineage_df.filter(col(_RUN_ID_COLUMN).isin(*run_ids))
        ).items()
        if period in remaining_counts
    }
    table.withdraw(
        [period for period in existing_periods if period not in remaining_counts]
    )
    files_by_schema: dict[StructType, dict[Period, list[str]]] = {}
    for period, schema in zip(
        affected_files, run_concurrently(table.spark, table.schema_of, affected_files)
    ):
        files_by_schema.setdefault(schema, {})[period] = affected_files[period]
    if affected_files:
        table.replace_files(
            affected_files,
            *[
                _exclude_runs(table.read_files(files), run_ids)
                for files in files_by_schema.values()
            ],
        )


def _backups_to_restore(
    history: Sequence[OverwrittenSnapshot], rolled_back_ids: set[str]
) -> Sequence[OverwrittenSnapshot]:
    """Return the snapshots taken after the latest overwrite that has not been rolled back."""
    active_positions = [
        position
        for position, snapshot in enumerate(history, 1)
        if snapshot.by_run not in rolled_back_ids
    ]
    return history[max(active_positions, default=0) :]


def _read_backup(
    bronze: PeriodTable, period: Period, snapshot: OverwrittenSnapshot
) -> DataFrame:
    partition_columns = {"service_type": lit(bronze.service), **period_literals(period)}
    return bronze.spark.read.parquet(snapshot.folder).withColumns(partition_columns)


def _exclude_runs(df: DataFrame, run_ids: set[str]) -> DataFrame:
    return df.filter(col(_RUN_ID_COLUMN).isNull() | ~col(_RUN_ID_COLUMN).isin(*run_ids))


def _count(dfs: Sequence[DataFrame]) -> dict[Period, int]:
    if not dfs:
        return {}
    counts_df = union_all([df.select(*PERIOD) for df in dfs]).groupBy(*PERIOD).count()
    return {Period.of(*period): count for *period, count in counts_df.collect()}
