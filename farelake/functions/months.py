"""Expressions for the period columns, `reference_year` (int) and `reference_month` (two-digit string)."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    get,
    greatest,
    length,
    lit,
    lpad,
    map_from_arrays,
    pmod,
    try_element_at,
)

from farelake.functions.clock import PICKUP_DATE
from farelake.periods import MONTH, YEAR, Period

# An array lookup is much cheaper per row than formatting the zero-padded month.
_MONTH_STRINGS_SQL = (
    f"array({', '.join(repr(f'{month:02d}') for month in range(1, 13))})"
)

# Zero-padded `reference_month`, even when partition discovery has inferred '01' as the integer 1.
PADDED_MONTH = f"IF(octet_length(string({MONTH})) = 2, string({MONTH}), lpad(string({MONTH}), 2, '0'))"

# Whether the pickup falls in its source file's month; null if the pickup time is null.
PICKED_UP_IN_PERIOD = f"(year({PICKUP_DATE}) = {YEAR} AND get({_MONTH_STRINGS_SQL}, month({PICKUP_DATE}) - 1) = {MONTH})"


def month_text(month: Column) -> Column:
    """Format a month number as a two-digit string."""
    return get(expr(_MONTH_STRINGS_SQL), month - 1)


def period_from(year: str, month: str) -> dict[str, Column]:
    """Build the period columns from integer-valued SQL expressions for the year and month."""
    return {
        YEAR: expr(f"int({year})"),
        MONTH: expr(f"get({_MONTH_STRINGS_SQL}, int({month}) - 1)"),
    }


def period_literals(period: Period) -> dict[str, Column]:
    """Build literal year and month columns for `period`."""
    return {YEAR: lit(period.year), MONTH: lit(period.month_text)}


def period_number() -> Column:
    """Return the row's `Period.number`."""
    return expr(f"{YEAR} * 12 + int({MONTH}) - 1")


def period_number_label(number: Column) -> Column:
    """Format a `period_number` as yyyy-MM."""
    return concat(
        floor(number / 12).cast("string"), lit("-"), month_text(pmod(number, 12) + 1)
    )


def period_label() -> Column:
    """Format the row's period as yyyy-MM."""
    return expr(f"concat(string({YEAR}), '-', {MONTH})")


def month_label(date: Column) -> Column:
    """Format a date as yyyy-MM, avoiding the session time zone conversion in `date_format`."""
    year = F.year(date).cast("string")
    return concat(
        lpad(year, greatest(length(year), lit(4)), "0"),
        lit("-"),
        month_text(F.month(date)),
    )


def period_start() -> Column:
    """Return the first day of the row's period."""
    return expr(f"make_date({YEAR}, int({MONTH}), 1)")


def is_period_sql(period: Period) -> str:
    """Return a SQL predicate matching rows in `period`."""
    return f"{YEAR} = {period.year} AND {MONTH} = '{period.month_text}'"


def in_periods(periods: Iterable[Period]) -> Column:
    """Return a predicate matching rows in any of `periods`."""
    return period_label().isin([str(period) for period in periods])


def value_for_period(values: Mapping[Period, object], data_type: str) -> Column:
    """Look up the row's period in `values`, returning null if it is absent."""
    map_keys = lit([period.number for period in values]).cast("array<int>")
    map_values = lit(list(values.values())).cast(f"array<{data_type}>")
    return try_element_at(map_from_arrays(map_keys, map_values), period_number())
