"""Synthetic test tables dominated by edge cases.

They cover half-cent amounts, IDs that overflow 32 bits, timestamps in the DST gap, pre-epoch fractional seconds,
a gap between months, an all-null month, and skew from one duplicated row that makes up a third of the data.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farelake.schemas import CHARGES, DROPOFF, PICKUP, TRIP_COLUMNS, TRIP_KEY
from tests.support import GREEN_SCHEMA, REISSUE_SCHEMA, SUBMISSION_SCHEMA, YELLOW_SCHEMA

MONTHS = [
    (2022, 10),
    (2022, 12),
    (2023, 1),
    (2023, 2),
    (2023, 3),
    (2023, 4),
    (2023, 5),
    (2023, 6),
]
FILE_FIELDS = [pa.field("file_year", pa.int32()), pa.field("file_month", pa.int32())]
ZONE_IDS = [1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 999, 2**40, None]
AMOUNTS = [
    0.0,
    -0.0,
    0.285,
    1.005,
    -1.005,
    2.675,
    10.125,
    -7.5,
    0.1,
    0.2,
    1e-7,
    99999.995,
    None,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(2023, 3, 12, 2, 30, 0, 700000),
    datetime(2023, 3, 12, 1, 59, 59, 999999),
    datetime(2022, 11, 6, 1, 30),
    datetime(1969, 12, 31, 23, 59, 58, 700000),
    datetime(2041, 7, 19, 23, 59, 59),
]
# Synthetic, deliberately malformed strings.
EDGE_CASE_NUMBER_STRINGS = [
    *(
        None,
        "",
        " \t",
        "N/A",
        "NULL",
        "NaN",
        "Infinity",
        "１２",
        "#2",
        "$9.5",
        "9,50",
        "1d",
        "0x1p3",
        ".",
        "-",
        "1 2",
    ),
    *(
        "2",
        " 2\n",
        "2.0",
        "002",
        "+2",
        "2.",
        ".5",
        "-.5",
        "-7.99",
        "9.5e+00",
        "1e999",
        " 2",
        "1.5," * 900,
    ),
    *("2147483647.9", "2147483648", "-2147483648", "9" * 400),
]
EDGE_CASE_TIMESTAMP_STRINGS = [
    *(
        None,
        "",
        "NULL",
        "08/01/2018 19:52",
        "2018-02-30 10:00:00",
        "2018-08-01 25:00:00",
        "2018-08-01 24:00:00",
    ),
    *(
        "2018-8-1",
        "2018-08-01 10:00",
        "2018-08-01 10:00:00Z",
        "2018-08-01 10:00:00.5",
        "2018-08-01 23:59:60",
    ),
    *(
        "2018-08-02",
        "2018-08-04T22:03:52",
        " 2018-08-01 09:46:41\t",
        "2018-03-11 02:30:00",
    ),
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write all six tables to `output_dir`."""
    rng = random.Random(seed)
    trips = [
        _random_trip(rng, *month)
        for month in MONTHS
        for _ in range(rng.choice([160, 200, 200, 400]))
    ]
    trips += [
        trip | {"total_amount": -(trip["total_amount"] or 0.0)}
        for trip in rng.choices(trips[:900], k=150)
    ]
    trips += [
        trip | {"file_year": 2023, "file_month": 6} for trip in rng.sample(trips, 60)
    ]
    trips += [{"file_year": 2031, "file_month": 8}] * 3 + [
        {"file_year": 2022, "file_month": 10}
    ]
    hot_key_trip = _random_trip(rng, 2023, 3) | {
        PICKUP: datetime(2023, 3, 20, 8),
        DROPOFF: datetime(2023, 3, 20, 9),
    }
    trips += [hot_key_trip | {"PULocationID": 1, "DOLocationID": 2}] * (len(trips) // 2)
    rng.shuffle(trips)
    _write(output_dir, "yellow_trips", trips, YELLOW_SCHEMA)

    march_trips = [
        trip for trip in trips if (trip["file_year"], trip["file_month"]) == (2023, 3)
    ]
    reissued = rng.choices(march_trips, k=len(march_trips)) + [
        _random_trip(rng, 2023, month) for month in (3, 7) * 20
    ]
    _write(
        output_dir,
        "yellow_reissues",
        [_as_reissue(trip) for trip in reissued],
        REISSUE_SCHEMA,
    )
    _write(
        output_dir, "yellow_supplements", _submissions(rng, trips), SUBMISSION_SCHEMA
    )

    green = [_random_trip(rng, 2023, month) for month in (1, 2, 9) * 30]
    green = [
        trip
        | {"lpep_pickup_datetime": trip[PICKUP], "lpep_dropoff_datetime": trip[DROPOFF]}
        for trip in green
    ]
    _write(output_dir, "green_trips", green, GREEN_SCHEMA)

    string_schema = pa.schema([(name, pa.string()) for name in TRIP_COLUMNS[:17]])
    archive = [
        {
            name: rng.choice(
                EDGE_CASE_TIMESTAMP_STRINGS
                if name in (PICKUP, DROPOFF)
                else EDGE_CASE_NUMBER_STRINGS
            )
            for name in string_schema.names
        }
        | {"file_year": 2018, "file_month": month}
        for month in (8, 11) * 150
    ]
    _write(output_dir, "yellow_archive", archive, string_schema)

    zones = {
        "LocationID": [1, 2, 3, 4, 5, 6, 8],
        "Borough": ["North", "Île Sud", "North", None, "Unknown", "north ", "East"],
        "zone_name": ["Market", "Field ", "Market", None, "", "Quay", "Never visited"],
        "service_zone": ["Core", "Airport", "Outer", None, None, "airport", "Outer"],
    }
    pq.write_table(pa.table(zones), output_dir / "taxi_zones.parquet")


def _random_trip(rng: random.Random, year: int, month: int) -> dict:
    def random_amount(max_amount: float) -> float | None:
        return (
            rng.choice(AMOUNTS)
            if rng.random() < 0.2
            else round(rng.uniform(0, max_amount), 2)
        )

    offset = timedelta(
        days=rng.choice([-40, -2, -1, 0, 0, 1, 5, 11, 27, 27]),
        minutes=30 * rng.randrange(48),
    )
    jitter = timedelta(microseconds=rng.choice([0, 0, 1, 999999, 17_000_000]))
    pickup = (
        rng.choice(EDGE_CASE_TIMESTAMPS)
        if rng.random() < 0.08
        else datetime(year, month, 1) + offset + jitter
    )
    seconds = rng.choice(
        [None, -60, 0, 0.3, 1.3, 1800, 1800, 86400, *[rng.randrange(60, 4000)] * 6]
    )
    trip = {charge: random_amount(3) for charge in CHARGES} | {
        "VendorID": rng.choice([1, 2, 2, 2, 2**31, None]),
        PICKUP: pickup,
        DROPOFF: (
            None
            if seconds is None
            else (pickup or datetime(year, month, 2)) + timedelta(seconds=seconds)
        ),
        "passenger_count": rng.choice([None, -1.0, 0.0, 1.0, 1.0, 1.0, 2.0, 5.0]),
        "trip_distance": rng.choice(
            [
                None,
                -1.0,
                0.0,
                1.0,
                3.0,
                5.0,
                10.0,
                0.995,
                9000.0,
                *[random_amount(12)] * 4,
            ]
        ),
        "RatecodeID": rng.choice([None, 1.0, 1.0, 2.0]),
        "store_and_fwd_flag": rng.choice([None, "N", "n", "N ", ""]),
        "PULocationID": rng.choice(ZONE_IDS),
        "DOLocationID": rng.choice([*ZONE_IDS, -3]),
        "payment_type": rng.choice([None, 0, 1, 1, 1, 2, 2**33]),
        "fare_amount": random_amount(20),
        "file_year": year,
        "file_month": month,
    }
    total_charges = round(sum(trip[charge] or 0 for charge in CHARGES), 2)
    return trip | {
        "total_amount": total_charges if rng.random() < 0.6 else random_amount(60)
    }


def _as_reissue(trip: dict) -> dict:
    downcast_fields = {
        name: None if trip[name] is None or trip[name] >= 2**31 else int(trip[name])
        for name in ("VendorID", "payment_type", "passenger_count", "RatecodeID")
    }
    return (
        trip
        | downcast_fields
        | {
            "Airport_fee": trip["airport_fee"],
            "hail_source": "app" if trip["extra"] else None,
        }
    )


def _submissions(rng: random.Random, trips: list[dict]) -> list[dict]:
    """Generate conflicting and duplicate submissions for a few trips. One voids a whole month; one adds a new month."""
    targets = rng.sample(trips, 80) + [_random_trip(rng, 2023, 2) for _ in range(20)]
    submissions = [
        _random_trip(rng, target["file_year"], target["file_month"])
        | {name: target.get(name) for name in TRIP_KEY}
        | {"change_kind": rng.choice(["add", "amend", "void", "VOID", "add ", None])}
        for target in rng.choices(targets, k=250)
    ]
    submissions += [{"file_year": 2031, "file_month": 8, "change_kind": "void"}]
    submissions += [_random_trip(rng, 2024, 1) | {"change_kind": "add"}]
    submissions = [
        submission
        | {
            "submission_id": submission_id,
            "received_at": datetime(2023, 8, rng.randint(1, 4)),
            "remark": rng.choice([None, "", "two\nlines", "café", "x" * 5000]),
        }
        for submission_id, submission in zip(
            rng.sample(range(10**6), len(submissions)), submissions
        )
    ]
    return submissions + rng.choices(submissions, k=60)


def _write(output_dir: Path, name: str, rows: list[dict], schema: pa.Schema) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema([*schema, *FILE_FIELDS])),
        output_dir / f"{name}.parquet",
    )
