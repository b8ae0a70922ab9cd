"""Tests that streaming results are independent of arrival order, batch size, restarts and batch replays."""

from datetime import date, datetime
from pathlib import Path

import pytest

from farelake import Period
from farelake.errors import MissingColumnsError
from farelake.maintenance.corrections import store_trips
from farelake.plans import bronze, gold
from farelake.schemas import GOLD_TRIPS, MONTHLY_KPIS
from farelake.sources.landing import LandingZone
from farelake.streaming import aggregates, submissions, zone_demand
from farelake.streaming.feeds import read_submission_stream, read_trip_stream
from farelake.streaming.ingestion import stream_landing_to_silver
from farelake.streaming.journal import Journal, RunningState
from farelake.streaming.lateness import DailyTrips
from tests.support import (
    REISSUE_SCHEMA,
    SUBMISSION_SCHEMA,
    YELLOW_SCHEMA,
    get_file_mtimes,
    make_df,
    land,
    make_submission,
    make_trip,
    values,
    drop_fields,
)

pytestmark = pytest.mark.slow


def delete_last_checkpoint_commit(checkpoint_dir: str) -> None:
    """Delete the last commit to simulate a crash between sink write and commit, forcing a replay of that batch."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        file.unlink()


@pytest.fixture
def feed(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, str(tmp_path / "feed"))


def test_landing_stream_writes_rows_to_bronze_and_silver_exactly_once(lake):
    def run_streams():
        stream_landing_to_silver(lake, files_per_batch=1)[-1].awaitTermination()

    land(lake.landing, [make_trip(), make_trip(), make_trip(month=3)])
    run_streams()
    for stream_name in ("bronze", "silver"):
        delete_last_checkpoint_commit(lake.progress(stream_name))
    land(lake.landing, [make_trip(None, month=2), make_trip()])
    run_streams()
    silver_mtimes = get_file_mtimes(lake.silver.path)
    run_streams()

    assert get_file_mtimes(lake.silver.path) == silver_mtimes
    for table in (lake.bronze, lake.silver):
        assert values(table.read(), "reference_month") == ["01", "01", "01", "02", "03"]
    assert all(
        "/landing/yellow/year=2023/" in path
        for path in values(lake.silver.read(), "source_file")
    )
    assert gold.build_gold(lake, 2023, [1])[GOLD_TRIPS.name] == 3
    with pytest.raises(ValueError, match="written by a stream"):
        bronze.ingest_month(lake, "yellow", 2023, 1)


def test_landing_streams_enable_concurrent_writers_without_modifying_caller_session(
    lake,
):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    land(lake.landing, [make_trip(), make_trip(month=2)])

    streams = stream_landing_to_silver(lake)
    streams[-1].awaitTermination()

    assert [
        stream._jsq.sparkSession().conf().get(max_writers_key) for stream in streams
    ] == ["16", "16"]
    assert lake.spark.conf.get(max_writers_key, None) is None
    assert values(lake.silver.read(), "reference_month") == ["01", "02"]


def test_running_stream_ingests_first_file_in_initially_empty_landing_zone(lake):
    Path(lake.landing.path).mkdir(parents=True)
    streams = stream_landing_to_silver(lake, every="100 milliseconds")
    try:
        land(lake.landing, [make_trip(month=4)])
        for stream in streams:
            stream.processAllAvailable()
    finally:
        for stream in streams:
            stream.stop()

    assert values(
        lake.silver.read(), "service_type", "reference_month", "pickup_hour"
    ) == [("yellow", "04", 10)]


def test_landing_stream_rejects_missing_columns_and_batch_tables(lake):
    land(lake.landing, [make_trip()])
    bronze.ingest_month(lake, "yellow", 2023, 1)
    with pytest.raises(ValueError, match="batch jobs"):
        stream_landing_to_silver(lake)

    land(lake.landing, [make_trip(month=2)], drop_fields(YELLOW_SCHEMA, "total_amount"))
    with pytest.raises(MissingColumnsError, match="2023-02.*total_amount"):
        stream_landing_to_silver(lake)


def test_landing_stream_rejects_incompatible_types_before_starting(lake):
    land(lake.landing, [make_trip()], REISSUE_SCHEMA)

    with pytest.raises(
        ValueError,
        match="where RatecodeID is bigint, not double; passenger_count is bigint",
    ):
        stream_landing_to_silver(lake)

    assert not lake.bronze.exists()


def test_kpi_and_quality_streams_are_idempotent_on_batch_replay(lake):
    def run_streams():
        aggregates.stream_monthly_kpis(
            read_trip_stream(lake.landing, files_per_batch=1), lake
        ).awaitTermination()
        aggregates.stream_quality_report(
            read_trip_stream(lake.landing), lake
        ).awaitTermination()

    land(
        lake.landing,
        [make_trip(total_amount=0.1), make_trip(month=2, total_amount=None)],
    )
    run_streams()
    for stream_name in ("monthly_kpis", "quality"):
        delete_last_checkpoint_commit(lake.progress(stream_name))
    land(lake.landing, [make_trip(total_amount=0.2, passenger_count=0)])
    run_streams()

    assert values(lake.gold(MONTHLY_KPIS).read()) == [
        (2023, "01", 0.15, 2, 0.3),
        (2023, "02", None, 1, None),
    ]
    report_df = lake.quality_report.read()
    assert report_df.count() == 24
    assert values(
        report_df.filter("failed_records > 0"),
        "reference_month",
        "rule_name",
        "failed_percentage",
    ) == [
        ("01", "zero_passenger_count", 50.0),
        ("02", "null_total_amount", 100.0),
        ("02", "records_outside_reference_month", 100.0),
    ]


def test_zone_demand_windows_include_arbitrarily_late_trips(spark, lake):
    zones_df = spark.createDataFrame([(1, "North")], "LocationID long, Borough string")

    def run_stream():
        zone_demand.stream_zone_demand(
            read_trip_stream(lake.landing), zones_df, lake
        ).awaitTermination()

    land(
        lake.landing,
        [
            make_trip("2023-01-01 00:10"),
            make_trip("2041-01-01 08:30", PULocationID=9),
            make_trip(None),
        ],
    )
    run_stream()
    delete_last_checkpoint_commit(lake.progress("zone_demand"))
    land(lake.landing, [make_trip("2023-01-01 00:30", month=6, total_amount=None)])
    run_stream()

    windows_df = lake.gold(zone_demand.ZONE_DEMAND).read()
    assert values(
        windows_df, "window_start", "Borough", "total_trips", "total_revenue"
    ) == [
        (datetime(2022, 12, 31, 23, 30), "North", 1, 20.0),
        (datetime(2023, 1, 1, 0, 0), "North", 2, 20.0),
        (datetime(2023, 1, 1, 0, 30), "North", 1, 0.0),
        (datetime(2041, 1, 1, 8, 0), None, 1, 20.0),
        (datetime(2041, 1, 1, 8, 30), None, 1, 20.0),
    ]


def test_single_row_batch_overwrites_only_its_date_partition_without_state_store(
    spark, lake
):
    zones_df = spark.createDataFrame([(1, "North")], "LocationID long, Borough string")
    table = lake.gold(zone_demand.ZONE_DEMAND)

    def ingest_and_list_files(rows: list[dict]) -> set[Path]:
        land(lake.landing, rows)
        zone_demand.stream_zone_demand(
            read_trip_stream(lake.landing), zones_df, lake
        ).awaitTermination()
        return set(Path(table.path).rglob("*.parquet"))

    files_before = ingest_and_list_files(
        [make_trip(f"2023-01-{day} 10:00") for day in (10, 11, 12)]
    )

    assert ingest_and_list_files([make_trip(None)]) == files_before
    assert {
        file.parent.name
        for file in ingest_and_list_files([make_trip("2023-01-11 10:20")])
        ^ files_before
    } == {"window_date=2023-01-11"}
    assert values(table.read(), "total_trips") == [1, 1, 1, 1, 2, 2]
    assert not Path(lake.progress("zone_demand"), "state").exists()


@pytest.mark.parametrize("restart_after_each_file", [True, False])
def test_late_rows_are_quarantined_and_invalid_dates_do_not_advance_watermark(
    spark, feed, tmp_path, restart_after_each_file
):
    daily_trips = DailyTrips(spark, str(tmp_path / "daily"))
    batches = [
        [
            make_trip("2023-01-20 12:00"),
            make_trip("2041-01-01 00:00"),
            make_trip("2001-01-01 00:00"),
        ],
        [
            make_trip("2023-01-19 12:00", month=2),
            make_trip("2023-01-19 11:59:59.9", month=2),
            make_trip(None, month=2),
        ],
        [
            make_trip("2001-01-01 00:00", month=3),
            make_trip("2023-03-31 00:00", month=3),
            make_trip("2023-03-01 00:00", month=3),
        ],
    ]
    for rows in batches:
        land(feed, rows)
        if restart_after_each_file:
            daily_trips.follow(read_trip_stream(feed)).awaitTermination()
            delete_last_checkpoint_commit(f"{daily_trips.folder}/progress")
    daily_trips.follow(read_trip_stream(feed)).awaitTermination()

    assert values(daily_trips.counts()) == [
        (None, 1, 0),
        (date(2001, 1, 1), 1, 1),
        (date(2023, 1, 19), 1, 1),
        (date(2023, 1, 20), 1, 0),
        (date(2023, 3, 1), 1, 0),
        (date(2023, 3, 31), 1, 0),
        (date(2041, 1, 1), 1, 0),
    ]
    assert values(daily_trips.late_rows()) == values(
        make_df(spark, [batches[1][1], batches[2][0]])
    )


def test_submissions_are_deduplicated_across_batches_and_restarts(
    spark, feed, tmp_path
):
    def ingest_submissions(*submission_ids: int):
        land(
            feed,
            [make_submission(submission_id, "add") for submission_id in submission_ids],
            SUBMISSION_SCHEMA,
        )
        submissions.stream_deduplicated_submissions(
            read_submission_stream(feed), str(tmp_path)
        ).awaitTermination()

    ingest_submissions(1, 2, 2)
    delete_last_checkpoint_commit(str(tmp_path / "progress"))
    ingest_submissions(2)
    ingest_submissions(1, 3)

    assert values(
        submissions.submission_journal(str(tmp_path)).read(spark), "submission_id"
    ) == [1, 2, 3]


@pytest.mark.parametrize("order", [1, -1], ids=["old first", "new first"])
def test_latest_submission_takes_precedence_regardless_of_arrival_order(
    spark, lake, feed, tmp_path, order
):
    rows = [
        make_trip(VendorID=1),
        make_trip(VendorID=2),
        make_trip(VendorID=3),
        make_trip(month=2),
        make_trip(month=3),
    ]
    trips_table = store_trips(make_df(spark, rows), str(tmp_path / "trips"))
    kpi_table = lake.gold(submissions.RESTATED_KPIS)
    older_batch = [
        make_submission(8, "amend", 1, VendorID=1),
        make_submission(9, "void", 1, VendorID=2),
        make_submission(7, "add", month=2),
    ]
    newer_batch = [
        make_submission(1, "void", 2, VendorID=1),
        make_submission(2, "amend", 2, VendorID=2, total_amount=5.01),
        make_submission(3, "void", 2, month=2),
    ]

    for batch in [older_batch, newer_batch][::order]:
        land(feed, batch, SUBMISSION_SCHEMA)
        submissions.stream_corrections(
            read_submission_stream(feed), trips_table, kpi_table, str(tmp_path)
        ).awaitTermination()
        delete_last_checkpoint_commit(str(tmp_path / "progress"))

    assert values(kpi_table.read()) == [
        (2023, "01", 2, 1, 25.01, 12.51),
        (2023, "03", 1, 0, 20.0, 20.0),
    ]


def test_journal_writes_are_idempotent_and_reads_prune_partitions(spark, tmp_path):
    df = make_df(spark, [make_trip(), make_trip(month=2)])
    journal = Journal(str(tmp_path / "journal"), df.schema)
    assert journal.read(spark).isEmpty()

    for batch_id in (0, 1, 1):
        journal.write(df, batch_id)
    journal.write(df.limit(0), 2)

    february_df = journal.entries(spark, [Period(2023, 2), Period(2023, 3)])
    assert values(february_df, "reference_month", "batch") == [("02", 0), ("02", 1)]
    assert all("reference_month=02" in file for file in february_df.inputFiles())
    assert values(journal.read(spark)) == values(df.union(df))


def test_running_state_handles_batch_replays_using_two_directories(spark, tmp_path):
    state = RunningState(str(tmp_path), spark.range(1).schema)

    for batch_id in (0, 0, 1, 2, 2, 3):
        state_df = state.write(
            state.before(spark, batch_id).union(spark.range(batch_id, batch_id + 1)),
            batch_id,
        )

    assert values(state_df, "id") == [0, 1, 2, 3]
    assert len(list(tmp_path.iterdir())) == 2
