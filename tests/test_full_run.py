"""Tests for the end-to-end pipeline, failure recovery, report exports and the CLI."""

import csv
import math
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from farelake import Lake, cli
from farelake.errors import MissingTableError
from farelake.plans import gold
from farelake.plans.full_run import StageError, run_all
from farelake.plans.reconciliation import layers_by_period
from farelake.plans.silver import load_silver
from farelake.quality import report as quality
from farelake.reports.answers import export_answers
from farelake.reports.insights import run_insights
from farelake.reports.statements import STATEMENTS, create_views, run_sql
from farelake.sources.exports import Report
from farelake.sources.stored import PeriodTable
from farelake.sources.tables import read_with_lineage
from tests.support import (
    get_file_mtimes,
    make_df,
    land,
    make_trip,
    values,
    collect_tuples,
)

pytestmark = pytest.mark.slow

TRIPS = [
    make_trip(month=4),
    make_trip(month=4),
    make_trip("2023-05-02 09:00", month=5, total_amount=1.005),
    make_trip(None, month=5),
]
EXPECTED_RECONCILIATION = [
    (2023, "04", 2, 2, 2, 12, 1, 40.0),
    (2023, "05", 2, 2, 2, 12, 1, 21.01),
]


def exported(lake: Lake, name: str) -> list[list[str]]:
    (csv_file,) = Path(lake.exports, name).glob("*.csv")
    return list(csv.reader(csv_file.read_text().splitlines()))


def test_run_all_populates_every_layer_and_exports_sorted_csvs(lake):
    land(lake.landing, TRIPS)

    summary = run_all(lake, months=[4, 5])

    assert (summary.bronze, summary.silver, summary.quality) == (
        {"04": 2, "05": 2},
        {"04": 2, "05": 2},
        24,
    )
    assert summary.exports == ["monthly_amount", "may_passengers", "quality_summary"]
    assert values(layers_by_period(lake)) == EXPECTED_RECONCILIATION
    assert exported(lake, "may_passengers") == [
        ["pickup_hour", "avg_passenger_count", "total_trips"],
        ["", "2.0", "1"],
        ["9", "2.0", "1"],
    ]
    assert exported(lake, "monthly_amount")[1] == ["2023", "04", "20.0", "2", "40.0"]


def test_exports_avoid_scientific_notation_and_round_trip(spark, lake):
    amounts = [None, 0.0001, 9.5, 101765751.96, 123456789012345.67, math.inf]
    report = Report(
        "amounts",
        spark.createDataFrame(list(enumerate(amounts)), "id int, amount double"),
        ["amount"],
    )

    report.export(lake.exports)

    expected = [
        "amount",
        "",
        "0.0001",
        "9.5",
        "101765751.96",
        "123456789012345.67",
        "Infinity",
    ]
    assert [row[1] for row in exported(lake, "amounts")] == expected
    assert values(report.exported(lake.exports), "amount") == amounts


def test_missing_month_fails_run_before_any_write(lake):
    land(lake.landing, TRIPS)

    with pytest.raises(StageError, match="bronze.*2023-01, 2023-02, 2023-03"):
        run_all(lake)
    assert [path.name for path in Path(lake.root).iterdir()] == ["landing"]


@pytest.mark.parametrize(
    ("stage", "table"),
    [("silver", "silver_yellow_trips"), ("gold", "gold_monthly_yellow_kpis")],
)
def test_rerun_after_partial_write_matches_clean_run(lake, monkeypatch, stage, table):
    land(lake.landing, TRIPS)
    landing_mtimes = get_file_mtimes(lake.landing.path)
    original_write = PeriodTable.write

    def write_partially_then_fail(self, df, *args):
        if not self.path.endswith(table):
            return original_write(self, df, *args)
        original_write(self, df.filter(col("reference_month") == "04"))
        for staging_dir in (".spark-staging-stopped", "_temporary/0/task_stopped"):
            df.write.partitionBy(*self.partition_columns).parquet(
                f"{self.path}/{staging_dir}"
            )
        raise OSError("the cluster went down")

    with monkeypatch.context() as patch, pytest.raises(StageError, match=stage):
        patch.setattr(PeriodTable, "write", write_partially_then_fail)
        run_all(lake, months=[4, 5])
    assert not Path(lake.exports).exists()

    run_all(lake, months=[4, 5])

    assert values(layers_by_period(lake)) == EXPECTED_RECONCILIATION
    assert len(exported(lake, "monthly_amount")) == 3
    assert get_file_mtimes(lake.landing.path) == landing_mtimes


def test_export_answers_requires_kpis_but_not_quality_report(spark, lake, caplog):
    with pytest.raises(MissingTableError):
        export_answers(lake)
    load_silver(lake, make_df(spark, TRIPS))
    gold.build_gold(lake)

    assert list(export_answers(lake, write=False)) == [
        "monthly_amount",
        "may_passengers",
    ]
    assert "no quality report" in caplog.text
    assert not Path(lake.exports).exists()

    export_answers(lake)
    export_answers(lake)
    assert len(exported(lake, "monthly_amount")) == 3


def test_sql_matches_dataframe_reports_in_rows_and_order(spark, lake, data_dir):
    load_silver(lake, read_with_lineage(spark, data_dir))
    gold.build_gold(lake)
    quality.check_quality(lake)
    quality_df = lake.quality_report.read()
    reports = export_answers(lake, write=False) | run_insights(lake)
    reports |= {
        report.name: report
        for report in (
            quality.sorted_report(quality_df),
            quality.top_failing_rules(quality_df),
        )
    }

    for name in STATEMENTS.keys() - {"monthly_overview"}:
        sql_df = run_sql(lake, name)
        assert sql_df.dtypes == reports[name].rows.dtypes
        assert collect_tuples(sql_df) == collect_tuples(reports[name].sorted()), name

    top_hours = reports["top_revenue_hours"]
    assert collect_tuples(
        top_hours.exported(lake.exports).orderBy("line_no").drop("line_no")
    ) == collect_tuples(top_hours.sorted())
    mtimes_before = get_file_mtimes(lake.root)
    create_views(lake)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_sql_matches_dataframe_reports_for_extreme_values_and_non_default_year(
    spark, lake
):
    edge_values = (math.nan, math.inf, -math.inf, 1e17, 1e300, 1.005)
    rows = [
        make_trip(
            f"2031-05-01 {hour:02d}:00",
            month=5,
            reference_year=2031,
            total_amount=amount,
            trip_distance=distance,
        )
        for hour, value in enumerate(edge_values)
        for amount, distance in ((value, 2.0 * hour), (20.0, value))
    ]
    load_silver(lake, make_df(spark, rows))
    gold.build_gold(lake)

    for name, report in (
        export_answers(lake, 2031, write=False) | run_insights(lake, write=False)
    ).items():
        sql_rows = collect_tuples(run_sql(lake, name, 2031))
        assert sql_rows and repr(sql_rows) == repr(
            collect_tuples(report.sorted())
        ), name


def test_cli_runs_stages_and_returns_nonzero_on_errors(
    lake, tmp_path, capsys, awkward_dir
):
    land(lake.landing, TRIPS)
    (tmp_path / "options").write_text(f"--root={lake.root}\n")

    def run_cli(command: str) -> int:
        return cli.main([*command.split(), f"@{tmp_path / 'options'}"])

    assert [
        run_cli("run"),
        run_cli("gold"),
        run_cli("bronze --service green --month 4"),
        run_cli("bronze --source x"),
    ] == [1] * 4
    commands = (
        "inspect",
        "bronze --months 4 5",
        "bronze --month 5 --mode append",
        "compact bronze",
        "silver --month 4",
        "silver --months 5",
        "quality --run-id nightly",
        "gold",
        "answers",
        "insights --skip-write",
        "sql monthly_overview",
        "reconcile",
        f"query month_row_counts {awkward_dir} --output {tmp_path / 'counts'}",
    )
    assert [run_cli(command) for command in commands] == [0] * len(commands)

    assert "2023-05: 2 files before, 1 after" in capsys.readouterr().out
    assert exported(lake, "monthly_amount")[2] == ["2023", "05", "10.5", "4", "42.01"]
    assert lake.spark.read.parquet(str(tmp_path / "counts")).count() == 9
