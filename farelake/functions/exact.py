"""Sums, means and ratios of monetary amounts and distances without floating-point error.

Each double is interpreted as its shortest decimal representation. Summing doubles makes results depend on task order
and rounds ties such as 27.025 incorrectly; casting every row to a wide decimal is several times slower than the scan.

Instead, each value is split into a *sum state*: a count, whole cents as a bigint, and a remainder (`rest`). Most values
are whole cents and need only two integer additions; only the others use decimal arithmetic. The remainder is stored in
units of 1e-12, which doubles can sum exactly. Magnitudes of 1e13 or more, NaN and infinity go entirely into the
remainder, in which case the result follows normal floating-point semantics.

Sum states are additive, so they can be used in rollups, windows and streaming state:

    trips.groupBy("month").agg(sum_state("fare").alias("fares")).select("month", mean("fares", 2), total("fares", 2))
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from farelake.schemas import BIGINT, DOUBLE, struct

SUM_STATE_TYPE = struct(count=BIGINT, cents=BIGINT, rest=DOUBLE)

_MAX_EXACT_VALUE = 1e13
_REMAINDER_SCALE = 10**12


def split(value: str) -> Column:
    """Convert the SQL expression `value` to a single-value sum state. Nulls add nothing to the count or sum."""
    return F.expr(_struct_sql(_state_fields_sql(value)))


def sum_state(value: str, times: str | None = None) -> Column:
    """Aggregate `value` into a sum state, optionally weighted by the frequency `times`. Both are SQL expressions."""
    return F.expr(sum_state_sql(value, times))


def sum_state_sql(value: str, times: str | None = None) -> str:
    """Return `sum_state` as a SQL string."""
    factor = f"({times}) * " if times else ""
    return _struct_sql(
        {
            name: f"sum({factor}{expr})"
            for name, expr in _state_fields_sql(value).items()
        }
    )


def add(state_expr: str, window: WindowSpec | None = None) -> Column:
    """Merge the sum states produced by a SQL expression, per group or over a window."""
    sums = {name: f"sum(({state_expr}).{name})" for name in SUM_STATE_TYPE.names}
    if window is None:
        return F.expr(_struct_sql(sums))
    return F.struct(
        *[F.expr(expr).over(window).alias(name) for name, expr in sums.items()]
    )


def total(column: str, digits: int | None = None) -> Column:
    """Return the total of the sum state in `column`, rounded half away from zero, or null if it is empty."""
    return F.expr(total_sql(column, digits))


def total_sql(column: str, digits: int | None = None) -> str:
    """Return `total` as a SQL string."""
    return _quotient_sql(column, f"IF(`{column}`.count != 0, 1, NULL)", digits)


def total_or_zero(column: str, digits: int | None = None) -> Column:
    """Like `total`, but return 0 if the sum state is empty."""
    return F.expr(_quotient_sql(column, "1", digits))


def mean(column: str, digits: int | None = None) -> Column:
    """Return the mean of the sum state in `column`, rounded half away from zero, or null if it is empty."""
    return F.expr(mean_sql(column, digits))


def mean_sql(column: str, digits: int | None = None) -> str:
    """Return `mean` as a SQL string."""
    return _quotient_sql(column, f"NULLIF(`{column}`.count, 0)", digits)


def ratio(numerator: str, denominator: str, digits: int) -> Column:
    """Divide two integer SQL expressions, rounding half away from zero. Return null if the denominator is 0."""
    return F.expr(
        f"double(round(try_divide(CAST({numerator} AS DECIMAL(38,18)), {denominator}), {digits}))"
    )


def percentage(numerator: str, denominator: str, digits: int) -> Column:
    """Return one count as a percentage of another, rounded half away from zero."""
    return ratio(f"({numerator}) * 100", denominator, digits)


def decimal_sql(value: str) -> str:
    """Return SQL casting a double to an exact decimal, or null at magnitudes >= 1e12. Slow, so use it on few rows."""
    return f"TRY_CAST({value} AS DECIMAL(30,18))"


def sum_to_cents(terms: Sequence[str]) -> Column:
    """Return the row-wise sum of a few columns, rounded to cents half away from zero.

    Floating-point error only affects rounding near a half cent, so only those rows are recomputed as decimals.
    """
    cents = f"({' + '.join(terms)}) * 100"
    needs_decimal = f"abs({cents} - rint({cents})) > 0.4D OR {' + '.join(f'abs({term})' for term in terms)} > 1e9"
    decimal_sum = f"double(round({' + '.join(map(decimal_sql, terms))}, 2))"
    return F.expr(
        f"coalesce(IF({needs_decimal}, {decimal_sum}, NULL), rint({cents}) / 100)"
    )


def _state_fields_sql(value: str) -> dict[str, str]:
    value = f"CAST({value} AS DOUBLE)"
    in_range = f"ABS({value}) < {_MAX_EXACT_VALUE}D"
    cents = f"RINT({value} * 100)"
    remainder = f"TRY_CAST({value} AS DECIMAL(32,18)) - TRY_CAST({cents} / 100 AS DECIMAL(16,2))"
    return {
        "count": f"IF({value} IS NULL, 0L, 1L)",
        "cents": f"CAST(IF({in_range}, {cents}, NULL) AS BIGINT)",
        "rest": f"""CASE WHEN NOT {in_range} THEN {value} * {_REMAINDER_SCALE}D
                         WHEN {cents} / 100 != {value} THEN CAST(({remainder}) * {_REMAINDER_SCALE} AS DOUBLE)
                         ELSE 0D END""",
    }


def _struct_sql(fields: Mapping[str, str]) -> str:
    return f"struct({', '.join(f'{expr} AS {name}' for name, expr in fields.items())})"


def _quotient_sql(column: str, divisor: str, digits: int | None) -> str:
    cents = f"COALESCE(`{column}`.cents, 0)"
    remainder = f"COALESCE(`{column}`.rest, 0)"
    decimal_sum = (
        f"CAST({cents} * 0.01 AS DECIMAL(19,2))"
        f" + CAST(TRY_CAST({remainder} AS DECIMAL(25,6)) / {_REMAINDER_SCALE} AS DECIMAL(26,18))"
    )
    double_sum = f"{cents} / 100D + {remainder} / {_REMAINDER_SCALE}D"
    quotients = [f"({amount}) / {divisor}" for amount in (decimal_sum, double_sum)]
    if digits is not None:
        quotients = [f"ROUND({quotient}, {digits})" for quotient in quotients]
    return f"COALESCE(CAST({quotients[0]} AS DOUBLE), {quotients[1]})"
