"""Tests comparing every SQL-expressible job with an independent DuckDB reference query."""

from importlib import import_module

import pytest

from tests.support import PACKAGE_DIR, assert_matches_sql, run_duckdb

pytestmark = pytest.mark.slow

# Reference queries that omit columns which are non-deterministic or cannot be computed in SQL.
PARTIAL_STATEMENTS = {
    "silver_rows_of_reissued_month": "silver_transform_month",
    "silver_rows_of_configured_months": "silver_transform_all_months",
    "failures_of_configured_months": "quality_report",
    "zone_hour_actuals_and_baseline": "zone_demand_forecast",
}


@pytest.mark.parametrize(
    "sql_file", sorted(PACKAGE_DIR.glob("*/sql/*.sql")), ids=lambda path: path.stem
)
def test_job_matches_reference_sql(spark, data_dir, sql_file):
    queries_module = import_module(f"farelake.{sql_file.parents[1].name}.queries")
    result_df = getattr(
        queries_module, PARTIAL_STATEMENTS.get(sql_file.stem, sql_file.stem)
    )(spark, data_dir)

    if sql_file.stem not in PARTIAL_STATEMENTS:
        assert result_df.columns == run_duckdb(data_dir, sql_file.read_text()).columns
    assert_matches_sql(result_df, data_dir, sql_file)
