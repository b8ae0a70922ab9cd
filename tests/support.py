"""Helpers for building small test inputs and comparing results."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

import farelake
from farelake.schemas import DROPOFF, PICKUP, SUBMISSION_FILE_SCHEMA, YELLOW_FILE_SCHEMA
from farelake.sources import storage
from farelake.sources.landing import LandingZone

PACKAGE_DIR = Path(farelake.__file__).parent

YELLOW_SCHEMA = to_arrow_schema(YELLOW_FILE_SCHEMA)
SUBMISSION_SCHEMA = to_arrow_schema(SUBMISSION_FILE_SCHEMA)
GREEN_SCHEMA = pa.schema(
    [field.with_name(field.name.replace("tpep", "lpep")) for field in YELLOW_SCHEMA][
        :-1
    ]
)
_REISSUE_TYPE_OVERRIDES = {
    "VendorID": pa.int32(),
    "payment_type": pa.int32(),
    "passenger_count": pa.int64(),
    "RatecodeID": pa.int64(),
}
REISSUE_SCHEMA = pa.schema(
    [
        (field.name, _REISSUE_TYPE_OVERRIDES.get(field.name, field.type))
        for field in YELLOW_SCHEMA
        if field.name not in ("store_and_fwd_flag", "airport_fee")
    ]
    + [("Airport_fee", pa.float64()), ("hail_source", pa.string())]
)


def make_trip(
    pickup: str | None = "2023-01-10 10:00",
    minutes: float | None = 20,
    month: int = 1,
    **overrides,
) -> dict:
    """Build a trip record whose defaults pass every validation rule."""
    start = pickup and datetime.fromisoformat(pickup)
    return {
        "VendorID": 1,
        PICKUP: start,
        DROPOFF: (
            None
            if start is None or minutes is None
            else start + timedelta(minutes=minutes)
        ),
        "passenger_count": 2,
        "trip_distance": 3.0,
        "RatecodeID": 1,
        "PULocationID": 1,
        "DOLocationID": 2,
        "payment_type": 1,
        "fare_amount": 20.0,
        "total_amount": 20.0,
        "reference_year": 2023,
        "reference_month": f"{month:02d}",
    } | overrides


def make_submission(
    submission_id: int, change_kind: str | None, day: int = 1, **overrides
) -> dict:
    """Build a submission record for the default trip, received on the given day of August 2023."""
    return make_trip(**overrides) | {
        "submission_id": submission_id,
        "change_kind": change_kind,
        "received_at": datetime(2023, 8, day),
    }


def make_df(
    spark: SparkSession, rows: list[dict], schema: pa.Schema = YELLOW_SCHEMA
) -> DataFrame:
    """Create a DataFrame with `schema` plus the reference year and month columns."""
    schema_with_period = pa.schema(
        [*schema, ("reference_year", pa.int32()), ("reference_month", pa.string())]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, schema_with_period),
        from_arrow_schema(schema_with_period, prefer_timestamp_ntz=True),
    )


def land(
    zone: LandingZone,
    rows: list[dict],
    schema: pa.Schema = YELLOW_SCHEMA,
    month: int | None = None,
) -> None:
    """Write one landing zone file per 2023 month in `rows`. If given, `month` gets a file even if it has no rows."""
    for partition_month in sorted(
        {row["reference_month"] for row in rows}
        | ({f"{month:02d}"} if month else set())
    ):
        partition_dir = Path(zone.path, "year=2023", f"month={partition_month}")
        partition_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            [row for row in rows if row["reference_month"] == partition_month], schema
        )
        pq.write_table(table, partition_dir / f"{uuid.uuid4().hex}.parquet")


def drop_fields(schema: pa.Schema, *names: str) -> pa.Schema:
    """Return `schema` without the named fields."""
    return pa.schema([field for field in schema if field.name not in names])


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of every file under `directory`."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or sorted tuples of several (all columns by default)."""
    rows = _sort_rows(
        [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_duckdb(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the tables in `data_dir` and their shared views."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection.sql(
        f"{(PACKAGE_DIR / 'sql' / 'shared_views.sql').read_text()} SELECT * FROM ({query})"
    )


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql_file: Path) -> None:
    """Assert that `result_df` matches the reference query on the query's columns, ignoring row order."""
    expected = run_duckdb(data_dir, sql_file.read_text())
    assert_same_rows(
        collect_tuples(result_df.select(*expected.columns)), expected.fetchall()
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, preserving their order."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, with a float tolerance far smaller than any rounding step."""
    assert len(actual) == len(expected)
    for row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def stopped_in_swap() -> Iterator[None]:
    """Simulate a failure mid-swap, after a table's old files are moved out but before the new ones are moved in."""
    original_move = storage.move

    def fail_on_pending_move(spark: SparkSession, source: str, target: str) -> None:
        if "/_pending/" in source:
            raise OSError("the cluster went down")
        original_move(spark, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="went down"
    ):
        patch.setattr(storage, "move", fail_on_pending_move)
        yield


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
