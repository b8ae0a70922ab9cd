"""Monthly column profiles for detecting data drift in a feed before any quality rule fails."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    expr,
    first,
    get,
    lit,
    log,
    posexplode,
    sqrt,
    transform,
    when,
    zip_with,
)

from farelake.functions import exact
from farelake.functions.bands import DISTANCE_BANDS
from farelake.functions.months import period_number
from farelake.functions.text import is_blank_sql, parse_text_sql
from farelake.periods import PERIOD
from farelake.schemas import DOUBLE, SILVER_TRIPS, TEXT, TRIP_COLUMNS, VENDOR

_SILVER_COLUMN_TYPES = {
    field.name: field.dataType
    for field in SILVER_TRIPS.schema
    if field.name in TRIP_COLUMNS
}
MEASURES = tuple(
    name for name, data_type in _SILVER_COLUMN_TYPES.items() if data_type == DOUBLE
)


def profile_columns(trips: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Compute the null count, exact distinct count, min, max, mean and population stddev per period and measure.

    All statistics are derived from a value histogram built in one scan. The standard deviation uses the two-pass
    algorithm, because the one-pass formula suffers from catastrophic cancellation on low-variance columns.
    """
    keys = [*PERIOD, "measure"]
    value, frequency = col("value"), col("count")
    values = posexplode(array(*[col(name).cast("double") for name in measures])).alias(
        "measure", "value"
    )
    histogram = trips.select(*PERIOD, values).groupBy(*keys, "value").count()
    means = histogram.groupBy(*keys).agg(
        exact.sum_state("value", times="count").alias("values")
    )
    means = means.select(*keys, exact.mean("values").alias("mean_value"))
    non_null_count = F.sum(when(value.isNotNull(), frequency))
    deviation = value - col("mean_value")
    return (
        histogram.join(means, keys)
        .groupBy(*PERIOD, get(lit(list(measures)), "measure").alias("column_name"))
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.max("mean_value").alias("mean_value"),
            sqrt(F.sum(frequency * deviation * deviation) / non_null_count).alias(
                "stddev_value"
            ),
        )
    )


def profile_cast_failures(trips: DataFrame) -> DataFrame:
    """Count null, blank, parseable and unparseable values per period for each string column that silver would cast."""
    string_cols = [
        field.name
        for field in trips.schema
        if field.dataType == TEXT and field.name in _SILVER_COLUMN_TYPES
    ]
    if not string_cols:
        raise ValueError("None of the trip columns is text, so typing loses nothing")
    count_exprs = [
        f"""struct(count({name}) AS filled, count_if({is_blank_sql(name)}) AS blank,
                   count({parse_text_sql(name, _SILVER_COLUMN_TYPES[name])}) AS readable) AS {name}"""
        for name in string_cols
    ]
    return (
        trips.groupBy(*PERIOD)
        .agg(F.count("*").alias("row_count"), *map(expr, count_exprs))
        .unpivot([*PERIOD, "row_count"], string_cols, "column_name", "counts")
        .selectExpr(
            *PERIOD,
            "column_name",
            "row_count - counts.filled AS null_values",
            "counts.blank AS blank_values",
            "counts.readable AS readable_values",
            "counts.filled - counts.blank - counts.readable AS unreadable_values",
        )
    )


def distance_mix_drift(trips: DataFrame) -> DataFrame:
    """Compute each vendor's distance-band population stability index (PSI) against the previous calendar month.

    Add-one (Laplace) smoothing keeps the index finite when a band is empty.
    """
    num_bands = len(DISTANCE_BANDS)
    distributions = (
        trips.withColumn("band", DISTANCE_BANDS.index("trip_distance"))
        .groupBy(VENDOR, *PERIOD)
        .agg(
            F.count("*").alias("total_trips"),
            array(*[count_if(col("band") == band) for band in range(num_bands)]).alias(
                "counts"
            ),
        )
        .withColumn(
            "shares",
            transform(
                "counts", lambda count: (count + 1) / (col("total_trips") + num_bands)
            ),
        )
    )
    prev_month_window = (
        Window.partitionBy(VENDOR).orderBy(period_number()).rangeBetween(-1, -1)
    )
    with_prev_month = distributions.withColumns(
        {
            "previous_trips": first("total_trips").over(prev_month_window),
            "previous_shares": first("shares").over(prev_month_window),
        }
    )
    psi_terms = zip_with(
        "shares", "previous_shares", lambda curr, prev: (curr - prev) * log(curr / prev)
    )
    psi = aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
    return with_prev_month.filter(col("previous_trips").isNotNull()).select(
        VENDOR, *PERIOD, "total_trips", "previous_trips", psi.alias("stability_index")
    )
