"""Tests that a rollback leaves every layer as if the ingestion run had never happened."""

import pytest
from pyspark.sql.functions import lit

from farelake import Lake, Period, cli
from farelake.maintenance.compaction import compact
from farelake.maintenance.rollback import roll_back_run
from farelake.plans.bronze import append_rows
from farelake.plans.catch_up import catch_up
from farelake.plans.gold import GOLD_DATASETS, trip_detail
from farelake.plans.reconciliation import trips_by_layer
from farelake.plans.silver import to_silver
from farelake.schemas import GOLD_TRIPS
from tests.support import (
    REISSUE_SCHEMA,
    YELLOW_SCHEMA,
    get_file_mtimes,
    make_df,
    stopped_in_swap,
    make_trip,
    values,
)

pytestmark = pytest.mark.slow

JANUARY = Period(2023, 1)
FEBRUARY = Period(2023, 2)


def run(lake: Lake, run_id: str, rows: list[dict], schema=YELLOW_SCHEMA):
    lineage = {
        "service_type": "yellow",
        "source_file": f"{run_id}.parquet",
        "ingestion_run_id": run_id,
    }
    return make_df(lake.spark, rows, schema).withColumns(
        {name: lit(value) for name, value in lineage.items()}
    )


def test_overwrite_rollback_preserves_later_appends_after_compaction_and_interruption(
    lake,
):
    lake.bronze.write(
        run(lake, "first", [make_trip(), make_trip(month=2), make_trip(month=2)])
    )
    lake.bronze.write(
        run(
            lake,
            "wrong/1",
            [make_trip(month=2, total_amount=1.0), make_trip(month=3)],
            REISSUE_SCHEMA,
        )
    )
    append_rows(
        lake.bronze,
        run(lake, "late", [make_trip(month=2, total_amount=1.0)]),
        [FEBRUARY],
    )
    compact(lake.bronze)
    catch_up(lake)
    tables = [
        lake.bronze,
        lake.silver,
        *map(lake.gold, GOLD_DATASETS),
        lake.quality_report,
    ]
    january_mtimes = [get_file_mtimes(table.folder(JANUARY)) for table in tables]

    with stopped_in_swap():
        roll_back_run(lake, "wrong/1")

    for _ in range(2):
        assert values(roll_back_run(lake, "wrong/1")) == [
            (2023, "02", 1, 2),
            (2023, "03", 1, 0),
        ]
        assert values(trips_by_layer(lake)) == [
            (2023, "01", *[1] * 6, 20.0),
            (2023, "02", *[3] * 5, 2, 41.0),
        ]
    assert values(lake.silver.read(2023, [2]), "source_file") == [
        "first.parquet",
        "first.parquet",
        "late.parquet",
    ]
    assert all(table.periods() == [JANUARY, FEBRUARY] for table in tables)
    assert [
        get_file_mtimes(table.folder(JANUARY)) for table in tables
    ] == january_mtimes


def test_append_rollback_preserves_files_from_other_runs(lake):
    lake.bronze.write(run(lake, "first", [make_trip(), make_trip(month=2)]))
    catch_up(lake)
    tables = [lake.bronze, lake.silver, lake.gold(GOLD_TRIPS)]
    files_before = [
        table.files(period) for table in tables for period in (JANUARY, FEBRUARY)
    ]
    bad_run_df = run(
        lake, "wrong", [make_trip(), make_trip(month=2), make_trip(month=3)]
    )
    for table, df in zip(
        tables, (bad_run_df, to_silver(bad_run_df), trip_detail(to_silver(bad_run_df)))
    ):
        table.write(df, "append")
    lake.gold(GOLD_TRIPS).create_view(GOLD_TRIPS.name)

    assert values(roll_back_run(lake, "wrong")) == [
        (2023, month, 1, 0) for month in ("01", "02", "03")
    ]

    assert [
        table.files(period) for table in tables for period in table.periods()
    ] == files_before
    assert values(lake.spark.table(GOLD_TRIPS.name), "ingestion_run_id") == [
        "first",
        "first",
    ]


def test_append_rollback_handles_shared_files_and_stale_layers_after_interruption(lake):
    rows = [make_trip(), make_trip(month=2)]
    lake.bronze.write(
        run(lake, "first", rows).union(run(lake, "wrong", rows)).coalesce(1)
    )
    catch_up(lake)
    append_rows(
        lake.bronze,
        run(lake, "late", [make_trip(month=2, total_amount=1.0)]),
        [FEBRUARY],
    )

    with stopped_in_swap():
        roll_back_run(lake, "wrong")

    assert values(roll_back_run(lake, "wrong")) == [
        (2023, "01", 1, 0),
        (2023, "02", 1, 0),
    ]
    assert values(trips_by_layer(lake)) == [
        (2023, "01", *[1] * 6, 20.0),
        (2023, "02", *[2] * 6, 21.0),
    ]


def test_append_does_not_rewrite_partition_when_another_has_extra_columns(lake):
    lake.bronze.write(run(lake, "first", [make_trip()]))
    lake.bronze.write(
        run(lake, "reissue", [make_trip(month=2, hail_source="app")], REISSUE_SCHEMA)
    )
    january_mtimes = get_file_mtimes(lake.bronze.folder(JANUARY))
    late_rows = [make_trip(month=month, store_and_fwd_flag="Y") for month in (1, 2)]

    assert (
        append_rows(lake.bronze, run(lake, "late", late_rows), [JANUARY, FEBRUARY]) == 2
    )

    assert january_mtimes.items() < get_file_mtimes(lake.bronze.folder(JANUARY)).items()
    assert values(
        lake.bronze.read(), "reference_month", "store_and_fwd_flag", "hail_source"
    ) == [
        ("01", None, None),
        ("01", "Y", None),
        ("02", None, "app"),
        ("02", "Y", None),
    ]


def test_rollback_does_not_restore_previously_rolled_back_run(lake):
    for run_id in ("first", "second", "third"):
        lake.bronze.write(run(lake, run_id, [make_trip()]))

    assert values(roll_back_run(lake, "second")) == []
    assert values(roll_back_run(lake, "third")) == [(2023, "01", 1, 1)]

    assert values(lake.silver.read(), "ingestion_run_id") == ["first"]
    assert lake.bronze.history() == {}


def test_rollback_rejects_unknown_run_without_modifying_files(lake):
    for run_id in ("first", "second"):
        lake.bronze.write(run(lake, run_id, [make_trip()]))
    mtimes_before = get_file_mtimes(lake.root)

    assert cli.main(["roll-back", "other", "--root", lake.root]) == 1

    assert get_file_mtimes(lake.root) == mtimes_before
