"""Wall-clock arithmetic on `timestamp_ntz`.

`date_trunc` and `timestampdiff` convert through the session time zone, which shifts times around DST transitions.
The expressions in this module avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, make_dt_interval, weekday

from farelake.schemas import DROPOFF, PICKUP

MINUTES_PER_DAY = 24 * 60

_DAYS_BEFORE_1970 = 1970 * 366


def epoch_second_sql(timestamp: str) -> str:
    """Return SQL for the seconds since the Unix epoch, rounded down."""
    # unix_timestamp is fast, but rounds fractional seconds up before 1970. To avoid that, shift those timestamps
    # past the epoch by a whole number of days first.
    shifted = f"unix_timestamp({timestamp} + INTERVAL {_DAYS_BEFORE_1970} DAYS) - {_DAYS_BEFORE_1970 * 86400}"
    return f"IF({timestamp} < TIMESTAMP_NTZ '1970-01-01', {shifted}, unix_timestamp({timestamp}))"


PICKUP_DATE = f"CAST({PICKUP} AS DATE)"
PICKUP_HOUR = f"hour({PICKUP})"
TRIP_SECONDS = f"({epoch_second_sql(DROPOFF)} - {epoch_second_sql(PICKUP)})"
TRIP_MINUTES = f"({TRIP_SECONDS} / 60)"


def pickup_date() -> Column:
    """Return the pickup date."""
    return expr(PICKUP_DATE)


def pickup_hour() -> Column:
    """Return the pickup hour (0-23)."""
    return expr(PICKUP_HOUR)


def trip_seconds() -> Column:
    """Return the trip duration, truncating both timestamps to whole seconds first. May be zero or negative."""
    return expr(TRIP_SECONDS)


def trip_minutes() -> Column:
    """Return `trip_seconds` converted to minutes."""
    return expr(TRIP_MINUTES)


def picked_up_on_weekend() -> Column:
    """Return whether the pickup was on a Saturday or Sunday."""
    return expr(f"weekday({PICKUP_DATE}) >= 5")


def wall_clock(text: str) -> Column:
    """Create a `timestamp_ntz` literal."""
    return lit(text).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def epoch_minute(timestamp: str) -> Column:
    """Return the minutes since the Unix epoch, rounded down."""
    return expr(f"floor({epoch_second_sql(timestamp)} / 60)")


def hour_start(date: Column, hour: Column) -> Column:
    """Return the timestamp at the start of `hour` on `date`."""
    return date.cast("timestamp_ntz") + make_dt_interval(hours=hour)


def iso_weekday(date: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date) + 1
