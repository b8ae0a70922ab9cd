"""Tests for reissues, late-arriving trips, corrections, compaction and other rewrites, including failure recovery."""

from collections import Counter

import pytest
from pyspark.sql.functions import assert_true, col

from farelake import Period
from farelake.errors import UnfinishedChangeError
from farelake.maintenance.compaction import FileCounts, compact
from farelake.maintenance.corrections import (
    merge_submissions,
    restated_kpis,
    store_trips,
)
from farelake.maintenance.refiling import partition_by_pickup_month
from farelake.maintenance.reissues import accept_reissue
from farelake.maintenance.repeats import store_distinct_trips
from farelake.plans import bronze, gold
from farelake.plans.silver import load_silver, to_silver
from farelake.quality.screening import screen_trips
from farelake.schemas import HOURLY_KPIS
from farelake.sources.stored import PeriodTable
from farelake.sources.tables import SUBMISSIONS, read_with_lineage, read_trips
from tests.support import (
    REISSUE_SCHEMA,
    SUBMISSION_SCHEMA,
    get_file_mtimes,
    make_df,
    settings,
    stopped_in_swap,
    make_submission,
    make_trip,
    values,
    collect_tuples,
)

JANUARY = Period(2023, 1)
FEBRUARY = Period(2023, 2)


def test_reissue_and_gold_refresh_leave_other_partitions_unchanged(spark, lake):
    load_silver(
        lake, make_df(spark, [make_trip(), make_trip("2023-02-03 04:00", month=2)])
    )
    gold.build_gold(lake)
    tables = [lake.silver, *map(lake.gold, gold.GOLD_DATASETS)]
    mtimes_before = [get_file_mtimes(table.folder(JANUARY)) for table in tables]

    reissued_periods = accept_reissue(
        lake,
        make_df(
            spark,
            [make_trip("2023-02-03 05:00", month=2, Airport_fee=1.5)],
            REISSUE_SCHEMA,
        ),
    )
    gold.refresh_gold(lake, reissued_periods)

    assert reissued_periods == [FEBRUARY]
    assert values(lake.silver.read(), "reference_month", "airport_fee") == [
        ("01", None),
        ("02", 1.5),
    ]
    assert values(lake.gold(HOURLY_KPIS).read(), "reference_month", "pickup_hour") == [
        ("01", 10),
        ("02", 5),
    ]
    assert [get_file_mtimes(table.folder(JANUARY)) for table in tables] == mtimes_before


def test_late_trips_are_appended_without_rewriting_existing_files(
    spark, lake, awkward_dir
):
    lake.bronze.write(read_with_lineage(spark, awkward_dir))
    mtimes_before = {
        path: mtime
        for path, mtime in get_file_mtimes(lake.bronze.path).items()
        if path.suffix == ".parquet"
    }
    submissions = read_with_lineage(spark, awkward_dir, SUBMISSIONS, run_id="late")

    appended_count = bronze.append_late_trips(lake, submissions)

    assert appended_count == submissions.filter("change_kind = 'add'").count()
    assert (
        appended_count == lake.bronze.read().filter("ingestion_run_id = 'late'").count()
    )
    assert mtimes_before.items() <= get_file_mtimes(lake.bronze.path).items()


@pytest.fixture
def stored_trips(spark, tmp_path) -> PeriodTable:
    rows = [make_trip(VendorID=vendor) for vendor in (1, 1, 2, 2, 2, None)] + [
        make_trip(month=2),
        make_trip(month=3),
    ]
    return store_trips(make_df(spark, rows), str(tmp_path / "trips"))


@pytest.fixture
def submissions(spark):
    rows = [
        make_submission(9, "void", day=1, VendorID=1),
        make_submission(3, "amend", day=2, VendorID=1, total_amount=3.0),
        make_submission(4, None, day=2, VendorID=1, total_amount=4.0),
        make_submission(5, "void", VendorID=2),
        make_submission(6, "amend", VendorID=7),
        make_submission(6, "amend", VendorID=7),
        make_submission(7, "void", VendorID=8),
        make_submission(8, "void", month=3),
    ]
    return make_df(spark, rows, SUBMISSION_SCHEMA)


EXPECTED_MERGED_ROWS = [
    ("01", None, 20.0, None),
    ("01", 1, 4.0, 4),
    ("01", 7, 20.0, 6),
    ("02", 1, 20.0, None),
]


def merged_rows(table: PeriodTable) -> list[tuple]:
    return values(
        table.read(), "reference_month", "VendorID", "total_amount", "submission_id"
    )


def test_merge_reports_changes_and_is_idempotent(stored_trips, submissions):
    february_mtimes = get_file_mtimes(stored_trips.folder(FEBRUARY))

    assert merge_submissions(stored_trips, submissions) == (
        1,
        2,
        4,
        [JANUARY, Period(2023, 3)],
    )
    assert merged_rows(stored_trips) == EXPECTED_MERGED_ROWS

    merge_submissions(stored_trips, submissions)
    assert merge_submissions(stored_trips, submissions.limit(0)) == (0, 0, 0, [])
    assert merged_rows(stored_trips) == EXPECTED_MERGED_ROWS
    assert get_file_mtimes(stored_trips.folder(FEBRUARY)) == february_mtimes
    assert not get_file_mtimes(f"{stored_trips.path}/_pending")


def test_merge_can_be_retried_after_interrupted_commit(stored_trips, submissions):
    with stopped_in_swap():
        merge_submissions(stored_trips, submissions)

    merge_submissions(stored_trips, submissions)

    assert merged_rows(stored_trips) == EXPECTED_MERGED_ROWS


def test_merge_ignores_stale_submissions_in_later_batch(
    spark, stored_trips, submissions
):
    merge_submissions(stored_trips, submissions)
    mtimes_before = get_file_mtimes(stored_trips.path)
    stale_rows = [
        make_submission(99, "amend", day=1, VendorID=1, total_amount=11.0),
        make_submission(1, "add", VendorID=2),
    ]

    assert merge_submissions(
        stored_trips, make_df(spark, stale_rows, SUBMISSION_SCHEMA)
    ) == (0, 0, 0, [])

    assert get_file_mtimes(stored_trips.path) == mtimes_before


def test_single_correction_rewrites_and_restates_only_affected_file(
    spark, tmp_path, monkeypatch
):
    trips_df = make_df(
        spark, [make_trip(VendorID=vendor) for vendor in range(400)]
    ).repartition(4)
    table = store_trips(trips_df, str(tmp_path / "trips"))
    restated_kpis(table, [JANUARY])
    files_before = table.files(JANUARY)

    merge_submissions(
        table,
        make_df(
            spark,
            [make_submission(1, "amend", VendorID=333, total_amount=1.0)],
            SUBMISSION_SCHEMA,
        ),
    )

    files_after = table.files(JANUARY)
    read_calls = []
    original_read_files = PeriodTable.read_files
    assert len(files_before.keys() - files_after.keys()) == 1
    monkeypatch.setattr(
        PeriodTable,
        "read_files",
        lambda self, files: read_calls.append(files)
        or original_read_files(self, files),
    )
    assert values(restated_kpis(table, [JANUARY])) == [
        (2023, "01", 400, 1, 7981.0, 19.95)
    ]
    assert read_calls == [{JANUARY: sorted(files_after.keys() - files_before.keys())}]
    assert values(table.read(), "VendorID") == list(range(400))


def test_rewrite_failure_before_commit_leaves_table_unchanged(stored_trips):
    rows_before = values(stored_trips.read())
    failing_df = stored_trips.read().filter(
        assert_true(col("reference_month") != "03").isNull()
    )

    with pytest.raises(Exception, match="is not true"):
        stored_trips.rewrite(failing_df, stored_trips.periods())
    stored_trips.recover()

    assert values(stored_trips.read()) == rows_before


@pytest.fixture
def fragmented(spark, lake) -> PeriodTable:
    load_silver(lake, make_df(spark, [make_trip(), make_trip(month=2)]))
    for amount in (1.0, 2.0, 2.0):
        lake.silver.write(
            to_silver(make_df(spark, [make_trip(total_amount=amount)])), "append"
        )
    return lake.silver


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(fragmented):
    rows_before = values(fragmented.read())
    february_mtimes = get_file_mtimes(fragmented.folder(FEBRUARY))

    assert compact(fragmented) == {
        JANUARY: FileCounts(4, 1),
        FEBRUARY: FileCounts(1, 1),
    }

    assert values(fragmented.read()) == rows_before
    assert get_file_mtimes(fragmented.folder(FEBRUARY)) == february_mtimes


def test_interrupted_compaction_commit_does_not_lose_or_duplicate_rows(
    spark, fragmented
):
    with stopped_in_swap():
        compact(fragmented)
    for read in (fragmented.read, lambda: fragmented.create_view("interrupted")):
        with pytest.raises(UnfinishedChangeError):
            read()

    fragmented.write(to_silver(make_df(spark, [make_trip(total_amount=3.0)])), "append")

    assert compact(fragmented)[JANUARY].after == 1
    assert values(fragmented.read(), "total_amount") == [1.0, 2.0, 2.0, 3.0, 20.0, 20.0]


def test_compaction_bin_packs_small_files_and_skips_files_at_target_size(
    spark, lake, sample_dir
):
    january_df = read_with_lineage(spark, sample_dir).filter("reference_month = '01'")
    load_silver(lake, january_df.coalesce(1))
    ((large_file, target_size),) = lake.silver.files(JANUARY).items()
    lake.silver.write(to_silver(january_df.repartition(24)), "append")
    rows_before = values(lake.silver.read())

    file_counts = compact(lake.silver, target_size=target_size)[JANUARY]

    file_sizes = lake.silver.files(JANUARY)
    assert file_counts.before == 25 and 3 <= file_counts.after <= 5
    assert file_sizes[large_file] == max(file_sizes.values()) == target_size
    assert values(lake.silver.read()) == rows_before


def test_deduplication_rerun_clears_partitions_whose_trips_moved_to_earlier_month(
    spark, tmp_path
):
    store_distinct_trips(make_df(spark, [make_trip(month=2)]), str(tmp_path))
    rows = [
        make_trip(month=2),
        make_trip(),
        make_trip(),
        make_trip(reference_year=2039),
    ]

    table = store_distinct_trips(make_df(spark, rows), str(tmp_path))

    assert values(
        table.read(), "reference_year", "reference_month", "copies", "periods"
    ) == [(2023, "01", 4, 3)]


def test_deduplication_writes_one_file_per_partition(spark, tmp_path):
    years = range(2000, 2020)
    trips_df = make_df(
        spark,
        [
            make_trip(reference_year=year, VendorID=year, extra=i)
            for year in years
            for i in range(30)
        ],
    )

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table = store_distinct_trips(trips_df, str(tmp_path))

    assert table.read().count() == 600
    assert len(table.read().inputFiles()) == len(years)


def test_deduplication_parallelism_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "farelake.maintenance.repeats._TRIPS_PER_TASK", 2, raising=False
    )
    make_df(spark, [make_trip(extra=i % 50) for i in range(100)]).coalesce(
        1
    ).write.parquet(str(tmp_path / "trips"))
    trips_df = spark.read.parquet(str(tmp_path / "trips"))
    sc = spark.sparkContext
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.openCostInBytes": "0",
    }

    with settings(spark, no_coalesce_conf):
        conf_before = spark.conf.getAll
        sc.setLocalProperty("spark.jobGroup.id", "deduplication")
        table = store_distinct_trips(trips_df, str(tmp_path))
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert spark.conf.getAll == conf_before

    tracker = sc.statusTracker()
    stage_ids = tracker.getJobInfo(
        max(tracker.getJobIdsForGroup("deduplication"))
    ).stageIds
    assert [
        tracker.getStageInfo(stage_id).numTasks >= 50 for stage_id in stage_ids
    ] == [True] * 3
    assert values(table.read(), "extra", "copies") == [(i, 2) for i in range(50)]


def test_partition_by_pickup_month_is_idempotent_and_separates_null_pickups(
    spark, tmp_path
):
    trips_df = make_df(
        spark, [make_trip(), make_trip("2001-01-01 00:00"), make_trip(None)]
    )

    partition_by_pickup_month(trips_df, str(tmp_path))

    assert values(
        partition_by_pickup_month(trips_df, str(tmp_path)), "pickup_month"
    ) == [None, "2001-01", "2023-01"]
    assert len(list(tmp_path.glob("trips_by_pickup_month/pickup_month=*"))) == 3


def test_union_of_accepted_and_quarantined_trips_equals_input(
    spark, awkward_dir, tmp_path
):
    screen_trips(
        make_df(
            spark,
            [
                make_trip(reference_year=1999),
                make_trip("1999-01-01", reference_year=1999),
            ],
        ),
        str(tmp_path),
    )
    trips_df = read_trips(spark, awkward_dir)

    accepted_df, quarantine_df = screen_trips(trips_df, str(tmp_path))

    assert Counter(
        collect_tuples(accepted_df)
        + collect_tuples(quarantine_df.select(*trips_df.columns))
    ) == Counter(collect_tuples(trips_df))
    assert screen_trips(accepted_df, str(tmp_path / "again")).quarantine.isEmpty()
