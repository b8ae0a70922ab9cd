"""Tests for fingerprints and fingerprint-based comparison of layers."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from farelake import cli
from farelake.functions.fingerprints import fingerprint
from farelake.plans.bronze import ingest_months
from farelake.plans.catch_up import catch_up, check_freshness
from farelake.plans.verification import compare_layers
from farelake.schemas import HOURLY_KPIS, MONTHLY_KPIS
from tests.support import get_executed_plan, land, make_trip, values


def test_fingerprint_ignores_row_order_and_detects_content_changes(spark):
    row_a = (1.0, 2.0)
    row_b = (3.0, None)
    nan_row = (math.nan, -0.0)
    groups = {
        "original": [row_a, row_a, row_b, nan_row],
        "reordered": [(math.nan, 0.0), row_a, row_b, row_a],
        "other row repeated": [row_a, row_b, row_b, nan_row],
        "both copies changed": [(7.0, 2.0), (7.0, 2.0), row_b, nan_row],
        "value moved into a null": [row_a, row_a, (None, 3.0), nan_row],
        "values traded between rows": [row_a, (3.0, 2.0), (1.0, None), nan_row],
        "empty row added": [row_a, row_a, row_b, nan_row, (None, None)],
    }
    labeled_rows = [(name, *row) for name, rows in groups.items() for row in rows]
    df = spark.createDataFrame(
        labeled_rows, "name string, fare double, `odd.name` double"
    )

    fingerprints = dict(
        values(
            df.groupBy("name").agg(
                fingerprint(["fare", "odd.name"]).alias("fingerprint")
            )
        )
    )

    assert fingerprints.pop("reordered") == fingerprints["original"]
    assert len(set(map(tuple, fingerprints.values()))) == len(fingerprints)


def test_detects_modified_value_when_counts_and_run_ids_match(lake, capsys):
    land(
        lake.landing,
        [
            make_trip(),
            make_trip(),
            make_trip(None),
            make_trip("2023-01-11 08:00", tolls_amount=6.55),
        ],
    )
    ingest_months(lake, "yellow", 2023, [1])
    assert set(
        values(compare_layers(lake), "gold_rows", "silver_matches", "gold_matches")
    ) == {(0, False, False)}
    catch_up(lake)
    assert cli.main(["verify", "--root", lake.root]) == 0

    modified_df = lake.silver.read().withColumn(
        "tolls_amount", col("tolls_amount") + 0.01
    )
    lake.silver.rewrite(modified_df, lake.silver.periods())

    assert values(check_freshness(lake), "silver_current") == [True]
    assert values(compare_layers(lake)) == [
        (2023, "01", None, 1, 1, 1, True, True, True),
        (2023, "01", date(2023, 1, 10), 2, 2, 2, True, True, True),
        (2023, "01", date(2023, 1, 11), 1, 1, 1, False, True, True),
    ]
    assert get_executed_plan(compare_layers(lake)).count("FileScan") == 3
    assert cli.main(["verify", "--root", lake.root]) == 1
    assert "2023-01-11" in capsys.readouterr().out
    assert cli.main(["verify", "--year", "2031", "--root", lake.root]) == 1


@pytest.mark.parametrize(
    ("dataset", "figure"),
    [(MONTHLY_KPIS, "total_revenue"), (HOURLY_KPIS, "avg_passenger_count")],
)
def test_modified_kpi_is_detected_and_rebuilt(lake, dataset, figure):
    land(lake.landing, [make_trip(), make_trip(month=2)])
    catch_up(lake)
    kpi_table = lake.gold(dataset)
    february = lake.silver.periods(2023, [2])

    kpi_table.rewrite(
        kpi_table.read_periods(february).withColumn(figure, col(figure) + 0.01),
        february,
    )

    assert values(compare_layers(lake), "reference_month", "kpis_match") == [
        ("01", True),
        ("02", False),
    ]
    assert catch_up(lake) == ([], [], february)
