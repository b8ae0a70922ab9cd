"""Schema drift handling: conform inputs to a common schema without dropping rows."""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from farelake.errors import MissingColumnsError
from farelake.functions.months import PADDED_MONTH
from farelake.functions.text import quoted, parse_text_sql
from farelake.periods import MONTH
from farelake.schemas import Dataset

log = logging.getLogger(__name__)

_INTEGERS_BY_WIDTH = ("tinyint", "smallint", "int", "bigint")
_TIME_TYPES = (DateType, TimestampNTZType, TimestampType)


def missing_columns(
    columns: Iterable[str], expected: Iterable[str], ignore_case: bool = False
) -> list[str]:
    """Return the names in `expected` that are missing from `columns`, preserving their order."""
    normalize = str.lower if ignore_case else str
    present = set(map(normalize, columns))
    return [name for name in expected if normalize(name) not in present]


def require_columns(
    columns: Iterable[str], required: Iterable[str], dataset_name: str
) -> None:
    """Raise a single `MissingColumnsError` listing all missing required columns. Matching is case-sensitive."""
    missing = missing_columns(columns, required)
    if missing:
        raise MissingColumnsError(dataset_name, missing)


def conform(
    df: DataFrame, dataset: Dataset, derived_exprs: Mapping[str, str] | None = None
) -> DataFrame:
    """Conform `df` to the columns, types and column order of `dataset`.

    Required columns must be present. Optional columns match case-insensitively; missing ones become typed nulls and
    log a warning. Values that cannot be cast become null. `derived_exprs` are SQL expressions over the cast columns.
    """
    derived_exprs = derived_exprs or {}
    require_columns(df.columns, dataset.required, dataset.name)
    base_schema = StructType(
        [field for field in dataset.schema if field.name not in derived_exprs]
    )
    for name in missing_columns(df.columns, base_schema.names, ignore_case=True):
        log.warning(
            "%s: the input has no column %s; it is filled with nulls",
            dataset.name,
            name,
        )
    select_exprs = {
        name: f"{sql} AS {name}"
        for name, sql in {MONTH: PADDED_MONTH, **derived_exprs}.items()
    }
    return align(df, base_schema).selectExpr(
        *[select_exprs.get(name, quoted(name)) for name in dataset.schema.names]
    )


def align(df: DataFrame, schema: StructType) -> DataFrame:
    """Project `df` onto `schema` in a single select, matching column names case-insensitively."""
    fields = _index_by_lowercase_name(df.schema)
    return df.selectExpr(
        *[
            f"{_try_cast_expr(fields.get(target.name.lower()), target.dataType)} AS {quoted(target.name)}"
            for target in schema
        ]
    )


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge `schemas` using the narrowest common types, keeping each column's first-seen casing and position."""
    merged: dict[str, StructField] = {}
    for schema in schemas:
        for key, field in _index_by_lowercase_name(schema).items():
            existing = merged.get(key, field)
            merged[key] = StructField(
                existing.name, _widen_type(existing.dataType, field.dataType)
            )
    return StructType(list(merged.values()))


def union_with_schema_merge(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames whose columns differ in presence, order, casing and type, without losing values.

    Unlike `unionByName`, this does not depend on the session's case sensitivity or ANSI mode, under which a union of
    string and numeric columns fails on the first unparseable value.
    """
    if not dfs:
        raise ValueError("There are no deliveries to stack")
    if len(dfs) == 1:
        return dfs[0]
    schema = merge_schemas(df.schema for df in dfs)
    return union_all(
        [df if schemas_match(df.schema, schema) else align(df, schema) for df in dfs]
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, using a balanced tree to avoid quadratic planning time."""
    if len(dfs) == 1:
        return dfs[0]
    midpoint = len(dfs) // 2
    return union_all(dfs[:midpoint]).union(union_all(dfs[midpoint:]))


def schemas_match(left: StructType, right: StructType) -> bool:
    """Return whether two schemas have the same column names, types and order."""
    return [(field.name, field.dataType) for field in left] == [
        (field.name, field.dataType) for field in right
    ]


def _index_by_lowercase_name(schema: StructType) -> dict[str, StructField]:
    fields = {field.name.lower(): field for field in schema}
    if len(fields) < len(schema):
        raise ValueError(
            f"Column names must differ in more than case: {', '.join(schema.names)}"
        )
    return fields


def _try_cast_expr(source: StructField | None, data_type: DataType) -> str:
    if source is None:
        return f"CAST(NULL AS {data_type.simpleString()})"
    if source.dataType == data_type:
        return quoted(source.name)
    if isinstance(source.dataType, StringType):
        return parse_text_sql(quoted(source.name), data_type)
    return f"TRY_CAST({quoted(source.name)} AS {data_type.simpleString()})"


def _widen_type(left: DataType, right: DataType) -> DataType:
    if left == right or isinstance(right, NullType):
        return left
    if isinstance(left, NullType):
        return right
    if isinstance(left, IntegralType) and isinstance(right, IntegralType):
        return max(
            left,
            right,
            key=lambda int_type: _INTEGERS_BY_WIDTH.index(int_type.simpleString()),
        )
    if isinstance(left, NumericType) and isinstance(right, NumericType):
        return DoubleType()
    if isinstance(left, _TIME_TYPES) and isinstance(right, _TIME_TYPES):
        return TimestampNTZType()
    return StringType()
