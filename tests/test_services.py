"""Tests for routing files in a mixed landing zone to services by schema."""

from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from farelake.plans.services import (
    KNOWN_SCHEMAS,
    SchemaVersion,
    ServiceTables,
    load_services,
    with_stored_metrics,
)
from farelake.schemas import YELLOW, Service
from farelake.sources.landing import LandingZone
from tests.support import (
    GREEN_SCHEMA,
    REISSUE_SCHEMA,
    YELLOW_SCHEMA,
    get_file_mtimes,
    land,
    make_trip,
    values,
    drop_fields,
)

pytestmark = pytest.mark.slow

SHUTTLE_SERVICE = Service("shuttle", "lpep_pickup_datetime", "lpep_dropoff_datetime")


def test_load_services_reports_file_status_and_supports_newly_registered_service(
    spark, lake
):
    def make_feed(name: str) -> LandingZone:
        return LandingZone(spark, f"{lake.incoming}/{name}")

    land(make_feed("a"), [make_trip(month=2, total_amount=5.0)], REISSUE_SCHEMA)
    land(make_feed("b"), [make_trip(), make_trip(), make_trip(month=2)])
    land(make_feed("c"), [make_trip()], drop_fields(YELLOW_SCHEMA, "extra"))
    land(
        make_feed("d"),
        [
            {
                name.replace("tpep", "lpep"): value
                for name, value in make_trip(minutes=6).items()
            }
        ],
        GREEN_SCHEMA,
    )
    # Simulate a corrupt Parquet file.
    corrupt_dir = Path(make_feed("e").path, "year=2023", "month=01")
    corrupt_dir.mkdir(parents=True)
    (corrupt_dir / "part.parquet").write_text("not Parquet")
    incoming_mtimes = get_file_mtimes(lake.incoming)

    rejection_reasons = dict(
        values(
            load_services(lake).where("status = 'refused'"), "source_table", "reason"
        )
    )
    outcomes_df = load_services(
        lake,
        [
            *KNOWN_SCHEMAS,
            SchemaVersion(SHUTTLE_SERVICE, 3, from_arrow_schema(GREEN_SCHEMA, True)),
        ],
    )

    assert rejection_reasons.keys() == {"c", "d", "e"}
    assert (
        rejection_reasons["c"]
        == "against yellow version 1, it lacks extra double and adds nothing"
    )
    assert values(
        with_stored_metrics(outcomes_df, lake, [YELLOW, SHUTTLE_SERVICE]).drop(
            "reason", "reference_year"
        )
    ) == [
        ("a", "02", "yellow", 2, "loaded", 1, 1, 5.0, 20.0),
        ("b", "01", "yellow", 1, "loaded", 2, 2, 40.0, 20.0),
        ("b", "02", "yellow", 1, "superseded", *[None] * 4),
        ("c", "01", None, None, "refused", *[None] * 4),
        ("d", "01", "shuttle", 3, "loaded", 1, 1, 20.0, 6.0),
        ("e", "01", None, None, "refused", *[None] * 4),
    ]
    assert values(lake.bronze.read(), "service_type") == ["yellow"] * 3
    assert (
        SHUTTLE_SERVICE.pickup
        in ServiceTables.of(lake, SHUTTLE_SERVICE).silver.read().columns
    )
    assert get_file_mtimes(lake.incoming) == incoming_mtimes
