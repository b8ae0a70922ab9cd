"""Copy downloaded monthly files into the landing zone's partition layout."""

import logging
import re
from typing import NamedTuple

from pyspark.sql.functions import lit

from farelake.lake import Lake
from farelake.periods import Period
from farelake.session import run_concurrently
from farelake.sources import storage
from farelake.sources.landing import FOLDER_MONTH, FOLDER_YEAR, read_file
from farelake.sources.parquet import write_partitions
from farelake.sources.stored import OVERWRITE

log = logging.getLogger(__name__)

# The source's naming convention for monthly files, e.g. yellow_tripdata_2023-01.parquet.
_MONTHLY_FILE_PATTERN = re.compile(r"yellow_tripdata_(\d{4})-(0[1-9]|1[0-2])\.parquet")


class IntakeResult(NamedTuple):
    """Newly landed periods, periods already present, and file names that do not match the monthly yellow pattern."""

    landed: list[Period]
    already_there: list[Period]
    ignored: list[str]


def land_downloads(lake: Lake, folder: str) -> IntakeResult:
    """Copy the monthly files in `folder` to the landing zone, skipping existing months. Source files are kept.

    The copy runs in Spark, so large files are distributed across the cluster, and preserves each file's schema. A
    partition becomes visible only once fully written, and empty files create none. Rerun to resume an interrupted load.
    """
    if not storage.exists(lake.spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    downloads, ignored = {}, []
    for path in storage.find_paths(lake.spark, folder, "*"):
        name = path.rpartition("/")[2]
        if match := _MONTHLY_FILE_PATTERN.fullmatch(name):
            downloads[Period.of(*match.groups())] = path
        else:
            log.warning(
                "%s is not named like a monthly yellow file; it is ignored", path
            )
            ignored.append(name)

    def copy_to_landing(period: Period) -> None:
        partition_columns = {
            FOLDER_YEAR: lit(period.year),
            FOLDER_MONTH: lit(period.month_text),
        }
        df = read_file(lake.spark, downloads[period]).withColumns(partition_columns)
        write_partitions(df, lake.landing.path, *partition_columns, mode=OVERWRITE)

    existing = lake.landing.files().keys()
    run_concurrently(lake.spark, copy_to_landing, downloads.keys() - existing)
    return IntakeResult(
        sorted(lake.landing.files().keys() - existing),
        sorted(downloads.keys() & existing),
        ignored,
    )
