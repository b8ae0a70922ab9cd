"""Tests for running analyses, models and the forecast on a lake rather than on consolidated tables."""

from dataclasses import replace
from pathlib import Path

import pytest

from farelake import Lake, Period, cli
from farelake.analyses import ANALYSIS_NAMES, analyse
from farelake.catalog import table_queries
from farelake.errors import MissingPeriodsError
from farelake.models import fares
from farelake.models.versions import score_month, train_version, find_model_version
from farelake.sources.tables import ZONES, read_with_lineage, table_path
from tests.support import PACKAGE_DIR, assert_matches_sql, make_df, make_trip, values

pytestmark = pytest.mark.slow

ANALYSIS_SQL_FILES = [
    path
    for path in sorted(PACKAGE_DIR.glob("*/sql/*.sql"))
    if path.stem in ANALYSIS_NAMES
]
JANUARY, FEBRUARY, MARCH, APRIL = (Period(2023, month) for month in (1, 2, 3, 4))


@pytest.fixture(scope="module")
def filled(spark, awkward_dir, tmp_path_factory) -> Lake:
    """Return a lake with the edge-case trips loaded into bronze."""
    lake = Lake(
        spark,
        str(tmp_path_factory.mktemp("filled")),
        zones_path=table_path(awkward_dir, ZONES),
    )
    lake.bronze.write(read_with_lineage(spark, awkward_dir))
    return lake


def command(lake: Lake, command_line: str) -> int:
    return cli.main(
        [*command_line.split(), "--root", lake.root, "--zones-path", lake.zones_path]
    )


@pytest.mark.parametrize("sql_file", ANALYSIS_SQL_FILES, ids=lambda path: path.stem)
def test_analysis_on_bronze_matches_reference_sql(filled, awkward_dir, sql_file):
    assert_matches_sql(analyse(filled, sql_file.stem), awkward_dir, sql_file)


def test_analysis_names_match_table_queries_and_unknown_names_are_rejected(filled):
    assert set(ANALYSIS_NAMES) <= table_queries().keys()
    with pytest.raises(ValueError, match="no analysis 'gold_build'"):
        analyse(filled, "gold_build")


def test_cli_analyses_selected_months_and_forecasts_one_week(spark, filled, tmp_path):
    assert (
        command(
            filled,
            f"analyse stratified_trip_sample --months 2 4 --output {tmp_path}/sample",
        )
        == 0
    )
    assert (
        command(filled, f"forecast 2023-01-01 2023-06-01 --output {tmp_path}/forecast")
        == 0
    )
    assert command(replace(filled, root=str(tmp_path)), "analyse kpi_cube") == 1

    assert set(values(spark.read.parquet(f"{tmp_path}/sample"), "reference_month")) == {
        "02",
        "04",
    }
    assert (
        spark.read.parquet(f"{tmp_path}/forecast").count()
        == 168 * filled.zones().count()
    )


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        ("durations", "predicted_minutes"),
        ("tips", "tip_probability"),
        ("passengers", "filled_passengers"),
    ],
)
def test_cli_trains_model_and_scores_later_month(filled, model, prediction):
    command_lines = (
        f"score {model} 6",
        f"train {model} 5",
        f"score {model} 4",
        f"score {model} 6",
    )

    assert [command(filled, command_line) for command_line in command_lines] == [
        1,
        0,
        1,
        0,
    ]
    assert filled.scores(model).periods() == [Period(2023, 6)]
    assert min(values(filled.scores(model).read(), prediction)) > 0


def test_scoring_uses_latest_complete_version_trained_on_earlier_months(
    spark, lake, monkeypatch
):
    flat_fare_trips = [
        make_trip(month=month, fare_amount=fare)
        for month, fare in ((1, 10.0), (2, 30.0), (2, 30.0), (3, 30.0))
    ]
    lake.bronze.write(
        make_df(spark, flat_fare_trips).selectExpr("*", "'yellow' AS service_type")
    )

    def simulate_failure(*_):
        raise OSError("the cluster went down")

    with pytest.raises(ValueError, match="no month before 2023-01"):
        train_version(lake, "fares", JANUARY)
    first_version = train_version(lake, "fares", FEBRUARY)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="went down"):
        patch.setattr(fares, "store_figures", simulate_failure)
        train_version(lake, "fares", MARCH)
    assert (
        Path(find_model_version(lake, "fares", MARCH)).name == Path(first_version).name
    )

    second_version = train_version(lake, "fares", MARCH)

    assert (
        Path(find_model_version(lake, "fares", APRIL)).name == Path(second_version).name
    )
    for _ in range(2):
        assert score_month(lake, "fares", FEBRUARY) == pytest.approx(
            {"rows": 2, "model_mae": 20, "baseline_mae": 20}
        )
    with pytest.raises(MissingPeriodsError, match="2023-04"):
        score_month(lake, "fares", APRIL)
