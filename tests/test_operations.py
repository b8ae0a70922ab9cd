"""Tests for routine lake operations: configuration, download ingestion, catch-up runs and maintenance commands."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelake import Period, cli
from farelake.config import Config
from farelake.plans import bronze
from farelake.plans.catch_up import catch_up, check_freshness
from farelake.plans.gold import refresh_gold
from farelake.plans.intake import land_downloads
from farelake.plans.reconciliation import layers_by_period
from farelake.plans.silver import load_silver, transform_periods
from farelake.schemas import GOLD_TRIPS, HOURLY_KPIS, MONTHLY_KPIS
from farelake.session import clone_session
from farelake.sources.landing import read_file
from farelake.sources.stored import PeriodTable
from farelake.streaming.jobs import StreamingJobs
from farelake.streaming.submissions import RESTATED_KPIS
from tests.support import (
    PACKAGE_DIR,
    REISSUE_SCHEMA,
    SUBMISSION_SCHEMA,
    YELLOW_SCHEMA,
    get_file_mtimes,
    make_df,
    land,
    settings,
    make_submission,
    make_trip,
    values,
)

pytestmark = pytest.mark.slow

JANUARY, FEBRUARY, MARCH = (Period(2023, month) for month in (1, 2, 3))


def write_download_file(
    folder: Path, name: str, rows: list[dict], schema: pa.Schema = YELLOW_SCHEMA
) -> str:
    folder.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / name)
    return str(folder / name)


def test_example_config_is_valid(spark):
    config = Config.read(str(PACKAGE_DIR.parent / "farelake.example.toml"))

    assert len(config.all_rules) == 14
    assert config.lake(spark).landing.path == "hdfs:///deliveries/yellow"


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("mnths = [1]", "mnths"),
        ("months = [13]", "1 to 12"),
        ("paths.platinum = 'x'", "platinum"),
        ("rules.zero_total_amount = 'true'", "zero_total_amount"),
        ("spark.spark.sql.ansi.enabled = true", "quotes"),
    ],
)
def test_invalid_config_is_rejected(tmp_path, text, complaint):
    (tmp_path / "lake.toml").write_text(text)

    with pytest.raises(ValueError, match=complaint):
        Config.read(str(tmp_path / "lake.toml"))


def test_cloned_session_inherits_conf_and_isolates_overrides(spark):
    with settings(spark, {"spark.sql.caseSensitive": "true"}):
        cloned_session = clone_session(spark, {"spark.sql.shuffle.partitions": "3"})

    assert cloned_session.conf.get("spark.sql.caseSensitive") == "true"
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (spark, cloned_session)
    ] == ["8", "3"]


def test_land_downloads_is_idempotent_and_preserves_schema_and_source_files(
    spark, lake, tmp_path
):
    download_dir = tmp_path / "downloads"
    land(lake.landing, [make_trip()])
    write_download_file(
        download_dir, "yellow_tripdata_2023-01.parquet", [make_trip(), make_trip()]
    )
    february_path = write_download_file(
        download_dir,
        "yellow_tripdata_2023-02.parquet",
        [make_trip(Airport_fee=1.5), {}],
        REISSUE_SCHEMA,
    )
    unrecognized_files = [
        "green_tripdata_2023-01.parquet",
        "yellow_tripdata_2023-13.parquet",
    ]
    for name in (*unrecognized_files, "yellow_tripdata_2023-03.parquet"):
        write_download_file(download_dir, name, [])
    download_mtimes = get_file_mtimes(str(download_dir))
    january_mtimes = get_file_mtimes(lake.landing.path)

    assert land_downloads(lake, str(download_dir)) == (
        [FEBRUARY],
        [JANUARY],
        unrecognized_files,
    )
    assert land_downloads(lake, str(download_dir)) == (
        [],
        [JANUARY, FEBRUARY],
        unrecognized_files,
    )

    landed_df = read_file(spark, lake.landing.files()[FEBRUARY])
    source_df = read_file(spark, february_path)
    assert (landed_df.dtypes, values(landed_df)) == (
        source_df.dtypes,
        values(source_df),
    )
    assert get_file_mtimes(str(download_dir)) == download_mtimes
    assert january_mtimes.items() <= get_file_mtimes(lake.landing.path).items()


def test_catch_up_rebuilds_only_new_republished_and_appended_months(
    spark, lake, tmp_path
):
    assert catch_up(lake) == ([], [], [])
    load_silver(lake, make_df(spark, [make_trip(reference_year=2018)]))
    land(lake.landing, [make_trip(), make_trip(month=2), make_trip(month=3)])
    assert catch_up(lake) == ([JANUARY, FEBRUARY, MARCH],) * 3
    january_mtimes = [
        get_file_mtimes(table.folder(JANUARY))
        for table in (lake.silver, lake.gold(GOLD_TRIPS))
    ]

    changed_path = write_download_file(
        tmp_path, "changed.parquet", [make_trip(total_amount=5.0)]
    )
    bronze.ingest_month(lake, "yellow", 2023, 2, source=changed_path)
    bronze.ingest_month(lake, "yellow", 2023, 3, "append", source=changed_path)

    assert values(check_freshness(lake).filter("reference_year = 2023")) == [
        (2023, "01", 1, 1, 1, True, True),
        (2023, "02", 1, 1, 1, False, False),
        (2023, "03", 2, 1, 1, False, False),
    ]
    assert catch_up(lake) == ([], [FEBRUARY, MARCH], [FEBRUARY, MARCH])
    assert catch_up(lake) == ([], [], [])
    assert values(lake.gold(MONTHLY_KPIS).read(), "total_revenue") == [5.0, 20.0, 25.0]
    assert [
        get_file_mtimes(table.folder(JANUARY))
        for table in (lake.silver, lake.gold(GOLD_TRIPS))
    ] == january_mtimes
    assert lake.silver.read(2018).count() == 1


def test_catch_up_resumes_after_kpi_write_failure(lake, monkeypatch):
    land(lake.landing, [make_trip()])
    original_write = PeriodTable.write

    def fail_on_kpi_write(self, *args):
        if self.path.endswith(MONTHLY_KPIS.name):
            raise OSError("the cluster went down")
        return original_write(self, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went down"):
        patch.setattr(PeriodTable, "write", fail_on_kpi_write)
        catch_up(lake)

    assert catch_up(lake) == ([], [], [JANUARY])
    assert values(layers_by_period(lake)) == [(2023, "01", 1, 1, 1, 12, 1, 20.0)]


def test_catch_up_rebuilds_stale_aggregates_after_detail_only_refresh(lake):
    land(lake.landing, [make_trip()])
    catch_up(lake)
    land(lake.landing, [make_trip(), make_trip()])
    bronze.ingest_month(lake, "yellow", 2023, 1)
    transform_periods(lake, [JANUARY])
    refresh_gold(lake, [JANUARY], datasets=[GOLD_TRIPS])
    detail_mtimes = get_file_mtimes(lake.gold(GOLD_TRIPS).path)

    assert values(check_freshness(lake)) == [(2023, "01", 3, 3, 3, True, False)]
    assert catch_up(lake) == ([], [], [JANUARY])

    assert [
        values(lake.gold(kpis).read(), "total_trips")
        for kpis in (MONTHLY_KPIS, HOURLY_KPIS)
    ] == [[3], [3]]
    assert set(values(lake.quality_report.read(), "total_records")) == {3}
    assert get_file_mtimes(lake.gold(GOLD_TRIPS).path) == detail_mtimes


def test_cli_uses_config_unless_overridden_by_options(lake, tmp_path, capsys):
    config_path = tmp_path / "lake.toml"
    config_path.write_text(
        f"root = '{lake.root}'\nyear = 2024\nmonths = [7]\nrules.long_ride = 'trip_distance > 50'"
    )
    july_trip = make_trip("2024-07-01 10:00")
    write_download_file(
        tmp_path / "downloads",
        "yellow_tripdata_2024-07.parquet",
        [july_trip, july_trip, july_trip | {"trip_distance": 99.0}],
    )
    reissue_path = write_download_file(
        tmp_path, "reissue.parquet", [july_trip], REISSUE_SCHEMA
    )

    def run_command(command: str) -> str:
        assert cli.main([*command.split(), "--config", str(config_path)]) == 0
        return capsys.readouterr().out.replace(" ", "")

    assert "landed:2024-07" in run_command(f"land {tmp_path / 'downloads'}")
    assert "|2024|07|true|3|" in run_command("inspect")
    assert "|2023|01|false|0|" in run_command("inspect --year 2023 --months 1")
    assert "gold:2024-07" in run_command("catch-up")
    assert "|2024|07|3|3|3|true|true|" in run_command("status")
    assert "|long_ride|1|33.3333|" in run_command("sql quality_worst_rules")
    assert "|2024-07-01|1|2|0|-40.0|" in run_command(f"compare 7 {reissue_path}")
    assert "|2024|07|1|" in run_command("quarantine")
    assert "|2024|07|2|" in run_command("deduplicate")
    assert "|2024|07|2024-07|0|3|60.0|" in run_command("refile")
    assert [cli.main(["status"]), cli.main(["status", "--config", "absent.toml"])] == [
        1,
        1,
    ]


def test_corrections_apply_before_and_after_ingestion_and_survive_reissue(lake):
    def run_corrections_stream() -> list[tuple]:
        assert cli.main(["follow", "corrections", "--root", lake.root]) == 0
        return values(
            lake.gold(RESTATED_KPIS).read(),
            "total_trips",
            "submitted_trips",
            "total_revenue",
        )

    land(
        lake.submissions,
        [make_submission(1, "amend", VendorID=2, total_amount=4.0)],
        SUBMISSION_SCHEMA,
    )
    assert run_corrections_stream() == [(1, 1, 4.0)]

    land(lake.landing, [make_trip(VendorID=vendor) for vendor in (1, 2, 3)])
    bronze.ingest_month(lake, "yellow", 2023, 1)
    land(lake.submissions, [make_submission(2, "void", VendorID=3)], SUBMISSION_SCHEMA)
    assert run_corrections_stream() == [(2, 1, 24.0)]

    land(lake.landing, [make_trip(VendorID=4)])
    bronze.ingest_month(lake, "yellow", 2023, 1)
    assert run_corrections_stream() == [(3, 1, 44.0)]

    mtimes_before = get_file_mtimes(StreamingJobs(lake).corrected_trips.path)
    assert run_corrections_stream() == [(3, 1, 44.0)]
    assert get_file_mtimes(StreamingJobs(lake).corrected_trips.path) == mtimes_before
