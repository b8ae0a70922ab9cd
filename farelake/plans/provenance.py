"""Track which silver files each monthly partition of a summary table was built from.

KPIs and quality counts have no run ID, so their tables keep a manifest instead. The manifest also covers the table's
own files, so any later write to either silver or the table makes the period stale, as does a missing manifest.
"""

import hashlib
import json
from collections.abc import Sequence

from farelake.periods import Period
from farelake.sources import storage
from farelake.sources.stored import PeriodTable

_MANIFEST_FILE = "_built_from.json"


def record_build(
    table: PeriodTable, silver_files: Sequence[str], periods: Sequence[Period]
) -> None:
    """Record in the manifest that `periods` of `table` have just been built from `silver_files`."""
    manifest = _read_manifest(table) | _fingerprint_periods(
        table, silver_files, periods
    )
    storage.write_text(
        table.spark, storage.join(table.path, _MANIFEST_FILE), json.dumps(manifest)
    )


def get_fresh_periods(table: PeriodTable, silver_files: Sequence[str]) -> set[Period]:
    """Return the periods of `table` whose silver files and output files still match the manifest."""
    manifest = _read_manifest(table)
    periods = table.periods()
    fingerprints = _fingerprint_periods(table, silver_files, periods)
    return {
        period
        for period in periods
        if manifest.get(str(period)) == fingerprints[str(period)]
    }


def _fingerprint_periods(
    table: PeriodTable, silver_files: Sequence[str], periods: Sequence[Period]
) -> dict[str, str]:
    """Hash each period's file names. Spark gives every output file a unique name, so the names identify the content."""
    by_partition: dict[tuple[str, ...], list[str]] = {}
    for path in [*silver_files, *table.read_present(periods).inputFiles()]:
        *partition_dirs, file_name = path.split("/")[-3:]
        by_partition.setdefault(tuple(partition_dirs), []).append(file_name)
    by_period = {
        period: sorted(
            by_partition.get(tuple(table.folder(period).split("/")[-2:]), ())
        )
        for period in periods
    }
    return {
        str(period): hashlib.sha256("/".join(names).encode()).hexdigest()
        for period, names in by_period.items()
    }


def _read_manifest(table: PeriodTable) -> dict[str, str]:
    path = storage.join(table.path, _MANIFEST_FILE)
    try:
        return (
            json.loads(storage.read_text(table.spark, path))
            if storage.exists(table.spark, path)
            else {}
        )
    except json.JSONDecodeError:
        return {}
