"""Schema definitions for every source feed and dataset."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
WALL_CLOCK = TimestampNTZType()
INSTANT = TimestampType()

VENDOR = "VendorID"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ORIGIN = "PULocationID"
DESTINATION = "DOLocationID"
ROUTE = (ORIGIN, DESTINATION)

# Trips have no ID column, so vendors identify them by this composite natural key.
TRIP_KEY = (VENDOR, PICKUP, DROPOFF, ORIGIN, DESTINATION)

# Charge columns that should sum to total_amount.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


@dataclass(frozen=True)
class Service:
    """A taxi service and the names of the pickup and dropoff timestamp columns in its source files."""

    name: str
    pickup: str
    dropoff: str

    @property
    def required(self) -> tuple[str, ...]:
        """The required columns for this service. A file missing any of them is rejected."""
        return (VENDOR, "passenger_count", "total_amount", self.pickup, self.dropoff)


YELLOW = Service("yellow", PICKUP, DROPOFF)
GREEN = Service("green", "lpep_pickup_datetime", "lpep_dropoff_datetime")


def get_lake_service(name: str) -> Service:
    """Look up a service by case-insensitive name, raising ValueError if the lake does not support it."""
    if name.lower() != YELLOW.name:
        raise ValueError(f"The lake holds only the {YELLOW.name} service, not {name!r}")
    return YELLOW


def struct(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The two columns that identify a row's period.
PERIOD_FIELDS = struct(reference_year=INT, reference_month=TEXT)

YELLOW_FILE_SCHEMA = struct(
    VendorID=BIGINT,
    tpep_pickup_datetime=WALL_CLOCK,
    tpep_dropoff_datetime=WALL_CLOCK,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    RatecodeID=DOUBLE,
    store_and_fwd_flag=TEXT,
    PULocationID=BIGINT,
    DOLocationID=BIGINT,
    payment_type=BIGINT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
)
TRIP_COLUMNS = tuple(YELLOW_FILE_SCHEMA.names)

# Reissued months use a newer schema version.
_REISSUE_TYPE_OVERRIDES = {
    "VendorID": INT,
    "payment_type": INT,
    "passenger_count": BIGINT,
    "RatecodeID": BIGINT,
}
YELLOW_REISSUE_FILE_SCHEMA = struct(
    **{
        field.name: _REISSUE_TYPE_OVERRIDES.get(field.name, field.dataType)
        for field in YELLOW_FILE_SCHEMA
        if field.name not in ("store_and_fwd_flag", "airport_fee")
    },
    Airport_fee=DOUBLE,
    hail_source=TEXT,
)

GREEN_FILE_SCHEMA = struct(
    VendorID=BIGINT,
    lpep_pickup_datetime=WALL_CLOCK,
    lpep_dropoff_datetime=WALL_CLOCK,
    store_and_fwd_flag=TEXT,
    PULocationID=BIGINT,
    DOLocationID=BIGINT,
    **dict.fromkeys(
        ("RatecodeID", "passenger_count", "trip_distance", "payment_type", "trip_type"),
        DOUBLE,
    ),
    **dict.fromkeys(
        (
            *(charge for charge in CHARGES if charge != "airport_fee"),
            "ehail_fee",
            "total_amount",
        ),
        DOUBLE,
    ),
)

SUBMISSION_FILE_SCHEMA = StructType(
    [
        *struct(submission_id=BIGINT, received_at=WALL_CLOCK, change_kind=TEXT),
        *YELLOW_FILE_SCHEMA,
        *struct(remark=TEXT),
    ]
)


@dataclass(frozen=True)
class Dataset:
    """A dataset definition: its name, schema and required input columns."""

    name: str
    schema: StructType
    required: tuple[str, ...] = ()


SILVER_TRIPS = Dataset(
    "silver_yellow_trips",
    struct(
        vendor_id=INT,
        VendorID=INT,
        tpep_pickup_datetime=WALL_CLOCK,
        tpep_dropoff_datetime=WALL_CLOCK,
        passenger_count=DOUBLE,
        trip_distance=DOUBLE,
        PULocationID=INT,
        DOLocationID=INT,
        payment_type=INT,
        fare_amount=DOUBLE,
        tip_amount=DOUBLE,
        tolls_amount=DOUBLE,
        total_amount=DOUBLE,
        congestion_surcharge=DOUBLE,
        airport_fee=DOUBLE,
        pickup_date=DATE,
        pickup_hour=INT,
        trip_duration_minutes=DOUBLE,
        reference_year=INT,
        reference_month=TEXT,
        service_type=TEXT,
        source_file=TEXT,
        ingestion_run_id=TEXT,
    ),
    YELLOW.required,
)

GOLD_TRIPS = Dataset(
    "gold_yellow_trips",
    struct(
        VendorID=INT,
        passenger_count=DOUBLE,
        total_amount=DOUBLE,
        tpep_pickup_datetime=WALL_CLOCK,
        tpep_dropoff_datetime=WALL_CLOCK,
        vendor_id=INT,
        pickup_date=DATE,
        pickup_hour=INT,
        reference_year=INT,
        reference_month=TEXT,
        trip_duration_minutes=DOUBLE,
        trip_distance=DOUBLE,
        payment_type=INT,
        fare_amount=DOUBLE,
        tip_amount=DOUBLE,
        source_file=TEXT,
        ingestion_run_id=TEXT,
    ),
    YELLOW.required,
)

MONTHLY_KPIS = Dataset(
    "gold_monthly_yellow_kpis",
    struct(
        reference_year=INT,
        reference_month=TEXT,
        avg_total_amount=DOUBLE,
        total_trips=BIGINT,
        total_revenue=DOUBLE,
    ),
)

HOURLY_KPIS = Dataset(
    "gold_hourly_passenger_kpis",
    struct(
        reference_year=INT,
        reference_month=TEXT,
        pickup_hour=INT,
        avg_passenger_count=DOUBLE,
        total_trips=BIGINT,
    ),
)

QUALITY_REPORT = Dataset(
    "quality_yellow_trips_report",
    struct(
        run_id=TEXT,
        service_type=TEXT,
        reference_year=INT,
        reference_month=TEXT,
        rule_name=TEXT,
        total_records=BIGINT,
        failed_records=BIGINT,
        failed_percentage=DOUBLE,
        created_at=INSTANT,
    ),
)
