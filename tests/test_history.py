"""Tests that trip version history is independent of how submissions are batched."""

from datetime import datetime

import pytest

from farelake import Period
from farelake.maintenance.history import TRIP_VERSIONS, TripHistory
from farelake.sources.stored import PeriodTable
from tests.support import (
    SUBMISSION_SCHEMA,
    get_file_mtimes,
    make_df,
    stopped_in_swap,
    make_submission,
    make_trip,
    values,
)

pytestmark = pytest.mark.slow


def test_late_arriving_submissions_are_ordered_among_existing_versions_and_voids(
    spark, tmp_path
):
    history = TripHistory(spark, str(tmp_path / "history"))
    unaffected_trips = [
        make_trip(VendorID=None, total_amount=7.0),
        make_trip(month=2, total_amount=8.0),
    ]
    history.start(make_df(spark, [make_trip(), make_trip(), *unaffected_trips]))
    february_path = PeriodTable(spark, history.path, TRIP_VERSIONS).folder(
        Period(2023, 2)
    )
    february_mtimes = get_file_mtimes(february_path)
    late_submissions = [
        make_submission(9, "amend", 1, total_amount=1.0),
        make_submission(3, None, 4, total_amount=3.0),
    ]

    history.load(
        make_df(
            spark,
            [
                make_submission(5, "void", 2),
                make_submission(4, "add", 4, total_amount=4.0),
            ],
            SUBMISSION_SCHEMA,
        )
    )
    with stopped_in_swap():
        history.load(make_df(spark, late_submissions, SUBMISSION_SCHEMA))
    history.load(make_df(spark, late_submissions * 2, SUBMISSION_SCHEMA))

    assert values(
        history.read(), "version", "total_amount", "submission_id", "ended_by"
    ) == [
        (0, 7.0, None, None),
        (0, 8.0, None, None),
        (0, 20.0, None, 9),
        (0, 20.0, None, 9),
        (1, 1.0, 9, 5),
        (3, 3.0, 3, 4),
        (4, 4.0, 4, None),
    ]
    timestamps = [
        datetime(2023, 7, 31, 23, 59),
        *(datetime(2023, 8, day) for day in (1, 2, 4)),
    ]
    assert [
        values(history.as_of(timestamp), "total_amount") for timestamp in timestamps
    ] == [
        [7.0, 8.0, 20.0, 20.0],
        [1.0, 7.0, 8.0],
        [7.0, 8.0],
        [4.0, 7.0, 8.0],
    ]
    assert get_file_mtimes(february_path) == february_mtimes
