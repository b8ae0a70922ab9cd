"""Tests for writes, data preservation and input validation in the landing, bronze, silver, quality and gold jobs."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit

from farelake import Lake, Period
from farelake.errors import MissingColumnsError, MissingPeriodsError, MissingTableError
from farelake.plans import bronze, gold, silver
from farelake.plans.inspection import inspect_landing
from farelake.quality.report import check_quality, read_summary
from farelake.quality.rules import count_failures
from farelake.schemas import (
    DROPOFF,
    GOLD_TRIPS,
    HOURLY_KPIS,
    MONTHLY_KPIS,
    SILVER_TRIPS,
    TRIP_COLUMNS,
)
from tests.support import (
    REISSUE_SCHEMA,
    YELLOW_SCHEMA,
    get_file_mtimes,
    make_df,
    land,
    settings,
    make_trip,
    values,
    drop_fields,
)

INVALID_TRIP = make_trip(
    "2022-12-31 23:50",
    minutes=-15,
    passenger_count=0,
    trip_distance=-1.0,
    total_amount=-5.0,
)


@pytest.fixture
def loaded(spark, lake) -> Lake:
    """Return a lake whose silver table has a valid and an invalid trip in January, and one trip in February."""
    silver.load_silver(
        lake,
        make_df(
            spark, [make_trip(), INVALID_TRIP, make_trip("2023-02-01 08:00", month=2)]
        ),
    )
    return lake


def test_inspection_reports_missing_files_and_schema_drift(lake):
    land(lake.landing, [make_trip(), make_trip()])
    land(
        lake.landing,
        [make_trip(month=2)],
        drop_fields(YELLOW_SCHEMA, "total_amount", "VendorID"),
    )
    land(lake.landing, [], month=4)

    profile_df, drift_df = inspect_landing(lake, 2023, [1, 2, 3, 4])

    assert values(
        profile_df,
        "reference_month",
        "present",
        "row_count",
        "column_count",
        "missing_required",
    ) == [
        ("01", True, 2, 19, ""),
        ("02", True, 1, 17, "VendorID,total_amount"),
        ("03", False, 0, None, None),
        ("04", False, 0, None, None),
    ]
    assert values(drift_df, "reference_month", "side", "field_name", "field_type") == [
        ("02", "only_in_base", "VendorID", "bigint"),
        ("02", "only_in_base", "total_amount", "double"),
    ]
    assert inspect_landing(lake, 2023, [2, 3]).drift.isEmpty()


def test_inspection_handles_empty_landing_zone(lake):
    profile_df, drift_df = inspect_landing(lake)

    assert values(profile_df, "present") == [False] * 5
    assert drift_df.isEmpty()


def test_bronze_preserves_raw_rows_and_adds_lineage(lake):
    land(lake.landing, [make_trip(), make_trip(), INVALID_TRIP])
    landing_mtimes = get_file_mtimes(lake.landing.path)

    assert bronze.ingest_month(lake, "YELLOW", 2023, "01", run_id="first") == 3

    bronze_df = bronze.read_bronze(lake)
    assert bronze_df.columns[:19] == list(TRIP_COLUMNS)
    assert set(
        values(
            bronze_df,
            "service_type",
            "reference_year",
            "reference_month",
            "ingestion_run_id",
        )
    ) == {("yellow", 2023, "01", "first")}
    assert {Path(name).name for name in values(bronze_df, "source_file")} == {
        path.name for path in landing_mtimes
    }
    assert Path(
        lake.root, "bronze/service_type=yellow/reference_year=2023/reference_month=01"
    ).is_dir()
    assert get_file_mtimes(lake.landing.path) == landing_mtimes


def test_bronze_merges_schemas_of_part_files_within_month(lake):
    for missing_column in ("extra", "mta_tax"):
        land(
            lake.landing,
            [make_trip(extra=1.0, mta_tax=0.5)],
            drop_fields(YELLOW_SCHEMA, missing_column),
        )

    bronze.ingest_month(lake, "yellow", 2023, 1)

    assert values(lake.bronze.read(), "extra", "mta_tax") == [(None, 0.5), (1.0, None)]


def test_same_schema_months_share_scan_and_partition_names_do_not_shadow_columns(lake):
    land(lake.landing, [make_trip(), make_trip(month=2), make_trip(month=2)])
    (file,) = Path(lake.landing.path).glob("*/month=02/*")
    file.with_name("parts").mkdir()
    file.rename(file.with_name("parts") / file.name)
    land(
        lake.landing,
        [make_trip(month=3, Year="MMXXIII")],
        YELLOW_SCHEMA.append(pa.field("Year", pa.string())),
    )

    assert len(lake.landing.scans(list(lake.landing.files()))) == 2
    assert bronze.ingest_months(lake, "yellow", 2023, [1, 2, 3]) == {
        "01": 1,
        "02": 2,
        "03": 1,
    }
    assert values(lake.bronze.read(2023, [3]), "Year") == ["MMXXIII"]


def test_overwrite_replaces_one_partition_even_in_static_mode_and_append_adds_rows(
    spark, lake
):
    land(lake.landing, [make_trip(), make_trip(month=2)])
    bronze.ingest_months(lake, "yellow", 2023, [1, 2], run_id="a")
    february_mtimes = get_file_mtimes(lake.bronze.folder(Period(2023, 2)))

    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "static"}):
        bronze.ingest_month(lake, "yellow", 2023, 1, run_id="b")
    bronze.ingest_month(lake, "yellow", 2023, 1, "append", run_id="c")

    assert values(lake.bronze.read(), "reference_month", "ingestion_run_id") == [
        ("01", "b"),
        ("01", "c"),
        ("02", "a"),
    ]
    assert get_file_mtimes(lake.bronze.folder(Period(2023, 2))) == february_mtimes


@pytest.mark.parametrize(
    ("arguments", "error"),
    [
        (("green", 2023, 1), ValueError),
        (("yellow", 2023, 13), ValueError),
        (("yellow", 2023, 1, "ignore"), ValueError),
        (("yellow", 2023, 2), MissingPeriodsError),
        (
            ("yellow", 2023, 1, "overwrite", "/no/such/file.parquet"),
            MissingPeriodsError,
        ),
    ],
)
def test_rejected_ingestion_writes_nothing(lake, arguments, error):
    land(lake.landing, [make_trip()])

    with pytest.raises(error):
        bronze.ingest_month(lake, *arguments)
    assert not lake.bronze.exists()


def test_multi_month_runs_report_all_missing_months_without_modifying_files(lake):
    land(lake.landing, [make_trip(), make_trip(month=3)])
    bronze.ingest_month(lake, "yellow", 2023, 1)
    mtimes_before = get_file_mtimes(lake.root)

    with pytest.raises(MissingPeriodsError, match="2023-02, 2023-04"):
        bronze.ingest_months(lake, "yellow", 2023, [1, 2, 3, 4])
    with pytest.raises(MissingPeriodsError, match="2023-02, 2023-03"):
        silver.transform_months(lake, 2023, [1, 2, 3])
    assert get_file_mtimes(lake.root) == mtimes_before


def test_reload_succeeds_when_all_months_are_present(lake):
    land(lake.landing, [make_trip(), make_trip(), make_trip(month=2)])

    assert values(bronze.try_ingest_months(lake, "yellow", 2023, [1, 3])) == [
        (2023, "01", 2, False, True, 0),
        (2023, "03", 0, True, True, 0),
    ]
    assert values(bronze.try_ingest_months(lake, "yellow", 2023, [1, 2])) == [
        (2023, "01", 2, False, False, 2),
        (2023, "02", 1, False, False, 1),
    ]


def test_multi_month_runs_treat_append_as_overwrite(lake, caplog):
    land(
        lake.landing,
        [make_trip(), make_trip(month=2), make_trip(month=2), make_trip(month=6)],
    )
    bronze.ingest_month(lake, "yellow", 2023, 6)
    silver.transform_month(lake, 2023, 6)

    for _ in range(2):
        assert list(
            bronze.ingest_months(lake, "yellow", 2023, [2, 1], "append").items()
        ) == [("02", 2), ("01", 1)]
        assert silver.transform_months(lake, 2023, [1, 2], "append") == {
            "01": 1,
            "02": 2,
        }

    assert caplog.text.count("overwrites instead") == 4
    for table in (lake.bronze, lake.silver):
        assert values(table.read(), "reference_month") == ["01", "02", "02", "06"]


def test_empty_reissue_clears_partition_in_every_layer(lake, tmp_path):
    def run_pipeline(source_lake: Lake):
        bronze.ingest_months(source_lake, "yellow", 2023, [1, 2])
        assert (
            sum(silver.transform_months(source_lake, 2023, [1, 2]).values())
            == gold.build_gold(source_lake)[GOLD_TRIPS.name]
        )
        check_quality(source_lake)

    land(lake.landing, [make_trip(), make_trip(month=2)])
    run_pipeline(lake)
    reissued_lake = replace(lake, landing_path=str(tmp_path / "reissued"))
    land(reissued_lake.landing, [make_trip(month=2)], month=1)
    run_pipeline(reissued_lake)

    for table in (
        lake.bronze,
        lake.silver,
        lake.quality_report,
        *map(lake.gold, gold.GOLD_DATASETS),
    ):
        assert set(values(table.read(), "reference_month")) == {"02"}


def test_silver_preserves_values_across_months_with_different_schemas(lake):
    land(lake.landing, [make_trip(airport_fee=1.25)])
    land(
        lake.landing,
        [make_trip(month=2, Airport_fee=1.75, hail_source="app")],
        REISSUE_SCHEMA,
    )
    string_row = {name: str(value) for name, value in make_trip(month=3).items()}
    land(
        lake.landing,
        [string_row],
        pa.schema([(name, pa.string()) for name in TRIP_COLUMNS[:17]]),
    )
    for month in (1, 2, 3):
        bronze.ingest_month(lake, "yellow", 2023, month)

    silver.transform_months(lake, 2023, [1, 2, 3])

    assert values(
        lake.silver.read(),
        "reference_month",
        "airport_fee",
        "passenger_count",
        "trip_duration_minutes",
    ) == [
        ("01", 1.25, 2.0, 20.0),
        ("02", 1.75, 2.0, 20.0),
        ("03", None, 2.0, 20.0),
    ]
    assert values(lake.bronze.read(2023, [1, 2]), "airport_fee", "hail_source") == [
        (1.25, None),
        (1.75, "app"),
    ]
    with pytest.raises(ValueError, match="turn into text"):
        bronze.ingest_months(lake, "yellow", 2023, [1, 3])


@pytest.mark.parametrize(
    "schemas", [(YELLOW_SCHEMA, REISSUE_SCHEMA), (REISSUE_SCHEMA, YELLOW_SCHEMA)]
)
def test_append_with_different_schema_keeps_partition_readable(lake, tmp_path, schemas):
    row = make_trip(
        airport_fee=1.5, Airport_fee=1.5, hail_source="app", store_and_fwd_flag="N"
    )
    for index, schema in enumerate(schemas):
        source_lake = replace(lake, landing_path=str(tmp_path / str(index)))
        land(source_lake.landing, [row], schema)
        bronze.ingest_month(source_lake, "yellow", 2023, 1, "append")

    assert values(
        lake.bronze.read(),
        "hail_source",
        "store_and_fwd_flag",
        "airport_fee",
        "passenger_count",
    ) == [
        (None, "N", 1.5, 2.0),
        ("app", None, 1.5, 2.0),
    ]


def test_silver_derives_columns_keeps_invalid_rows_and_warns_on_missing_optional_columns(
    spark, caplog
):
    df = make_df(
        spark,
        [make_trip(minutes=30, VendorID=2**31), INVALID_TRIP],
        drop_fields(YELLOW_SCHEMA, "airport_fee"),
    )

    silver_df = silver.to_silver(df.withColumn("reference_month", lit(1)))

    assert silver_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in SILVER_TRIPS.schema
    ]
    assert values(
        silver_df,
        "vendor_id",
        "pickup_date",
        "pickup_hour",
        "trip_duration_minutes",
        "reference_month",
    ) == [
        (None, date(2023, 1, 10), 10, 30.0, "01"),
        (1, date(2022, 12, 31), 23, -15.0, "01"),
    ]
    assert "no column airport_fee" in caplog.text


@pytest.mark.parametrize("job", [silver.to_silver, gold.trip_detail, count_failures])
def test_error_lists_all_missing_columns(spark, job):
    df = make_df(
        spark, [make_trip()], drop_fields(YELLOW_SCHEMA, DROPOFF)
    ).withColumnRenamed("total_amount", "Total_amount")

    with pytest.raises(MissingColumnsError, match="yellow_trips") as exc_info:
        job(df)
    assert set(exc_info.value.columns) == {"total_amount", DROPOFF}


def test_required_columns_are_validated_per_month(lake):
    land(lake.landing, [make_trip()])
    land(
        lake.landing,
        [make_trip(month=2)],
        drop_fields(YELLOW_SCHEMA, "passenger_count"),
    )
    for month in (1, 2):
        bronze.ingest_month(lake, "yellow", 2023, month)

    with pytest.raises(MissingColumnsError, match="passenger_count"):
        silver.transform_months(lake, 2023, [1, 2])
    assert not lake.silver.exists()


@pytest.mark.parametrize("job", [gold.build_gold, check_quality])
def test_downstream_jobs_reject_missing_silver_table_or_columns(spark, lake, job):
    with pytest.raises(MissingTableError):
        job(lake)

    lake.silver.write(
        silver.to_silver(make_df(spark, [make_trip()])).drop(
            "total_amount", "passenger_count"
        )
    )
    with pytest.raises(MissingColumnsError) as exc_info:
        job(lake)
    assert set(exc_info.value.columns) == {"total_amount", "passenger_count"}


@pytest.mark.parametrize("job", [gold.build_gold, check_quality])
def test_downstream_jobs_reject_unpartitioned_silver_table(spark, lake, job):
    silver.to_silver(make_df(spark, [make_trip()])).write.parquet(lake.silver.path)

    with pytest.raises(MissingColumnsError, match="reference_year, reference_month"):
        job(lake)


def test_read_prunes_unselected_partitions(loaded):
    # Synthetic corrupt file that would fail the read if January were scanned.
    Path(loaded.silver.folder(Period(2023, 1)), "broken.parquet").write_text(
        "not Parquet"
    )

    assert values(loaded.silver.read(2023, [2, "12"]), "reference_month") == ["02"]
    assert loaded.silver.read(2019).isEmpty()
    with pytest.raises(ValueError, match="1 to 12"):
        loaded.silver.read(2023, [13])


def test_quality_counts_failures_per_rule_without_modifying_silver(spark, loaded):
    mtimes_before = get_file_mtimes(loaded.silver.path)

    assert check_quality(loaded, 2023, [1], run_id="checked") == 12

    report_df = spark.table("quality_yellow_trips_report")
    assert set(values(report_df, "run_id", "reference_month", "total_records")) == {
        ("checked", "01", 2)
    }
    assert values(
        report_df.filter("failed_records = 1 AND failed_percentage = 50"), "rule_name"
    ) == [
        "dropoff_before_pickup",
        "invalid_trip_duration",
        "negative_total_amount",
        "negative_trip_distance",
        "records_outside_reference_month",
        "zero_passenger_count",
    ]
    assert report_df.filter("failed_records = 0").count() == 6
    assert get_file_mtimes(loaded.silver.path) == mtimes_before


def test_quality_runs_overwrite_or_append_and_summary_aggregates_them(loaded):
    assert read_summary(loaded) is None

    check_quality(loaded, run_id="a")
    check_quality(loaded, 2023, [1], run_id="b")
    check_quality(loaded, 2023, [1], "append", run_id="c")

    runs_df = (
        loaded.quality_report.read().select("reference_month", "run_id").distinct()
    )
    assert values(runs_df) == [("01", "b"), ("01", "c"), ("02", "a")]
    metrics = values(
        read_summary(loaded).rows,
        "total_records",
        "failed_records",
        "max_failed_percentage",
    )
    assert metrics == [(2, 2, 50.0)] * 6


def test_count_failures_applies_custom_rules_to_any_dataframe(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", -1), ("a", None)], "shop string, stock int"
    )

    failures_df = count_failures(df, ["shop"], {"oversold": "stock < 0"})

    assert values(failures_df) == [("a", "oversold", 3, 1, 33.3333)]


def test_gold_writes_three_datasets_and_registers_them_for_sql(spark, loaded):
    assert gold.build_gold(loaded, 2023) == {
        GOLD_TRIPS.name: 3,
        MONTHLY_KPIS.name: 2,
        HOURLY_KPIS.name: 3,
    }
    assert gold.build_gold(loaded, 2023, [2]) == {
        GOLD_TRIPS.name: 1,
        MONTHLY_KPIS.name: 1,
        HOURLY_KPIS.name: 1,
    }

    assert values(spark.table(MONTHLY_KPIS.name), *MONTHLY_KPIS.schema.names) == [
        (2023, "01", 7.5, 2, 15.0),
        (2023, "02", 20.0, 1, 20.0),
    ]
    assert spark.table(GOLD_TRIPS.name).count() == 3


def test_gold_and_quality_filter_to_yellow_service(spark, lake):
    services = explode(lit(["yellow", "green"]))
    lake.silver.write(
        silver.to_silver(
            make_df(spark, [make_trip()]).withColumn("service_type", services)
        )
    )

    check_quality(lake)

    assert gold.build_gold(lake)[GOLD_TRIPS.name] == 1
    assert set(values(lake.quality_report.read(), "total_records")) == {1}


def test_silver_without_service_column_defaults_to_yellow(spark, lake):
    lake.silver.write(
        silver.to_silver(make_df(spark, [make_trip()])).drop(
            "service_type", "tip_amount"
        )
    )

    assert gold.build_gold(lake)[GOLD_TRIPS.name] == 1


def test_year_without_trips_builds_empty_datasets(loaded):
    assert set(gold.build_gold(loaded, 1999).values()) == {0}
    assert check_quality(loaded, 1999) == 0


def test_paths_support_uri_scheme_spaces_and_quotes(spark, tmp_path):
    local_lake = Lake(spark, str(tmp_path / "the city's lake"))
    land(local_lake.landing, [make_trip()])
    lake = replace(local_lake, root=f"file://{local_lake.root}/")

    bronze.ingest_month(lake, "yellow", 2023, 1)
    silver.transform_month(lake, 2023, 1)
    gold.build_gold(lake)

    assert spark.table(GOLD_TRIPS.name).count() == 1
