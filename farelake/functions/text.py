"""Parse numbers and timestamps from strings. Invalid values become null instead of raising an error.

Spark's casts accept values that are invalid in a trip file ('NaN', '1d', '0x1p3', '2018-8'), so strings are validated
against a regex first. Possessive quantifiers keep matching linear, even on values thousands of characters long.
Leading and trailing ASCII whitespace is allowed and ignored by the casts.
"""

from pyspark.sql.types import DataType, DoubleType, IntegralType, TimestampNTZType

_DECIMAL_PATTERN = r"[+-]?\d++(?:\.\d*+)?"
_FRACTION_ONLY_PATTERN = r"[+-]?\.\d++"
_NUMBER_PATTERN = rf"(?:{_DECIMAL_PATTERN}|{_FRACTION_ONLY_PATTERN})(?:[eE][+-]?\d++)?"
_FINITE_NUMBER_PATTERN = r"[+-]?\d{1,300}+(?:\.\d*+)?"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?"


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_blank_sql(expr: str) -> str:
    """Return a SQL predicate matching strings that are empty or contain only ASCII whitespace."""
    return _matches(expr, "")


def parse_text_sql(expr: str, data_type: DataType) -> str:
    """Return SQL that parses the string expression `expr` as `data_type`.

    Doubles must be finite decimal numbers, with an optional sign and exponent. Integers must have no exponent and fit
    the target type; any fractional part is truncated. Timestamps must be valid yyyy-MM-dd dates, optionally followed
    by a space or T and HH:mm:ss.
    """
    cast_expr = f"TRY_CAST({expr} AS {data_type.simpleString()})"
    if isinstance(data_type, DoubleType):
        is_finite = f"{_matches(expr, _NUMBER_PATTERN)} AND abs({cast_expr}) < double('infinity')"
        return f"IF({_matches(expr, _FINITE_NUMBER_PATTERN)} OR {is_finite}, {cast_expr}, NULL)"
    if isinstance(data_type, IntegralType):
        whole_part = f"""CASE WHEN {_matches(expr, _DECIMAL_PATTERN)} THEN substring_index({expr}, '.', 1)
                              WHEN {_matches(expr, _FRACTION_ONLY_PATTERN)} THEN '0' END"""
        return f"TRY_CAST({whole_part} AS {data_type.simpleString()})"
    if isinstance(data_type, TimestampNTZType):
        return f"IF({_matches(expr, _TIMESTAMP_PATTERN)}, {cast_expr}, NULL)"
    return cast_expr


def _matches(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A\s*+{pattern}\s*+\z'"
