"""Small-file compaction for monthly partitions fragmented by many small appends."""

from collections.abc import Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from farelake.functions import exact
from farelake.functions.months import value_for_period
from farelake.operators.conform import union_all
from farelake.periods import PERIOD, Period
from farelake.session import clone_session
from farelake.sources.stored import PeriodTable

TARGET_FILE_SIZE = 128 * 2**20


class FileCounts(NamedTuple):
    """Number of data files in a period before and after compaction."""

    before: int
    after: int


def compact(
    table: PeriodTable, target_size: int = TARGET_FILE_SIZE
) -> dict[Period, FileCounts]:
    """Bin-pack each period's files smaller than half of `target_size` into files of up to `target_size`.

    Larger files are left untouched. Each task reads one bin and writes it once, so there is no shuffle and row order
    within each input file is preserved. The data is unchanged. If interrupted, run it again.
    """
    table.recover()
    files_before = {period: table.files(period) for period in table.periods()}
    compaction_conf = {
        "spark.sql.files.maxPartitionBytes": str(target_size),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
    }
    tuned_table = replace(table, spark=clone_session(table.spark, compaction_conf))
    files_by_schema: dict[object, dict[Period, list[str]]] = {}
    for period, sizes in files_before.items():
        small_files = [name for name, size in sizes.items() if size < target_size / 2]
        if len(small_files) > 1:
            files_by_schema.setdefault(table.schema_of(period), {})[
                period
            ] = small_files
    for files in files_by_schema.values():
        # Scan each period separately: a bin spanning several periods would leave a small file in each.
        tuned_table.replace_files(
            files,
            union_all(
                [tuned_table.read_files({period: files[period]}) for period in files]
            ),
        )
    return {
        period: FileCounts(len(sizes), len(table.files(period)))
        for period, sizes in files_before.items()
    }


def compaction_report(
    table: PeriodTable, counts: Mapping[Period, FileCounts]
) -> DataFrame:
    """Report each period's current row count and revenue, and its file counts before and after compaction."""
    return (
        table.read()
        .groupBy(*PERIOD)
        .agg(
            count("*").alias("row_count"),
            exact.sum_state("total_amount").alias("total_revenue"),
        )
        .withColumns(
            {
                "total_revenue": exact.total("total_revenue", 2),
                "files_before": value_for_period(
                    {period: files.before for period, files in counts.items()}, "bigint"
                ),
                "files_after": value_for_period(
                    {period: files.after for period, files in counts.items()}, "bigint"
                ),
            }
        )
    )
