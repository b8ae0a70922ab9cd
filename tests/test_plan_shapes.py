"""Tests for the physical plan properties that determine whether a job scales on a large cluster."""

import re
from types import SimpleNamespace

import pytest

from farelake.catalog import table_queries
from farelake.plans.silver import load_silver
from farelake.sources.scratch import get_shared_folder
from farelake.sources.tables import read_with_lineage
from tests.support import get_executed_plan, settings

# (query name, number of trip columns read excluding period columns, maximum number of shuffles)
SINGLE_SCAN_QUERIES = [
    ("gold_trip_detail", 9, 0),
    ("gold_monthly_kpis", 1, 1),
    ("gold_hourly_passenger_kpis", 2, 1),
    ("trips_by_day", 1, 2),
    ("payment_distribution", 1, 3),
    ("top_revenue_hours", 2, 1),
    ("quality_worst_rules", 5, 1),
    ("quality_trend", 5, 2),
    ("clean_vs_raw_kpis", 5, 2),
    ("column_profile", 8, 4),
    ("refund_matching", 6, 1),
    ("kpi_cube", 3, 2),
    ("daily_trend", 2, 3),
    ("zone_net_flow", 4, 2),
    ("approx_frequent_routes", 2, 1),
]


@pytest.mark.parametrize(("name", "columns", "shuffles"), SINGLE_SCAN_QUERIES)
def test_query_uses_single_pruned_scan_and_bounded_shuffles(
    spark, sample_dir, name, columns, shuffles
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(table_queries()[name](spark, sample_dir))

    (read_schema,) = re.findall(r"FileScan parquet .*ReadSchema: struct<(.*)>", plan)
    assert (
        len(
            [field for field in read_schema.split(",") if not field.startswith("file_")]
        )
        == columns
    )
    assert len(re.findall(r"[+:]- Exchange ", plan)) <= shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_top_n_queries_avoid_global_sort(spark, sample_dir):
    for name in ("top_revenue_hours", "quality_worst_rules"):
        assert "TakeOrderedAndProject" in get_executed_plan(
            table_queries()[name](spark, sample_dir)
        )


def test_reissue_month_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert "EqualTo(file_month,3)" in get_executed_plan(
        table_queries()["reissue_diff"](spark, sample_dir)
    )


def test_write_with_row_count_runs_as_one_single_stage_job(spark, lake, sample_dir):
    trips_df = read_with_lineage(spark, sample_dir)
    sc = spark.sparkContext

    sc.setLocalProperty("spark.jobGroup.id", "counted write")
    written_count = load_silver(lake, trips_df)
    sc.setLocalProperty("spark.jobGroup.id", None)

    (job_id,) = sc.statusTracker().getJobIdsForGroup("counted write")
    assert len(sc.statusTracker().getJobInfo(job_id).stageIds) == 1
    assert written_count == trips_df.count()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=mock_sc))
