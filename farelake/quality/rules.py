"""The twelve data quality rules and single-pass failure counting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, count, expr, when

from farelake.functions import exact
from farelake.functions.clock import TRIP_SECONDS
from farelake.functions.months import PICKED_UP_IN_PERIOD
from farelake.functions.text import quoted
from farelake.operators.conform import require_columns
from farelake.periods import PERIOD
from farelake.schemas import DROPOFF, PICKUP, QUALITY_REPORT

# Maps each rule name to a SQL predicate that is true for failing rows. A null result counts as a pass.
Rules = Mapping[str, str]

TRIP_RULES: Rules = {
    "null_pickup_datetime": f"{PICKUP} IS NULL",
    "null_dropoff_datetime": f"{DROPOFF} IS NULL",
    "dropoff_before_pickup": f"{DROPOFF} < {PICKUP}",
    "null_total_amount": "total_amount IS NULL",
    "negative_total_amount": "total_amount < 0",
    "zero_total_amount": "total_amount = 0",
    "null_passenger_count": "passenger_count IS NULL",
    "negative_passenger_count": "passenger_count < 0",
    "zero_passenger_count": "passenger_count = 0",
    "negative_trip_distance": "trip_distance < 0",
    "invalid_trip_duration": f"({TRIP_SECONDS} > 0) IS NOT TRUE",
    "records_outside_reference_month": f"{PICKED_UP_IN_PERIOD} IS NOT TRUE",
}

# The rules use only source columns, so they apply to landing, bronze and silver rows alike.
RULE_INPUT_COLUMNS = (
    *PERIOD,
    PICKUP,
    DROPOFF,
    "total_amount",
    "passenger_count",
    "trip_distance",
)


def fails_any_rule(rules: Rules = TRIP_RULES) -> Column:
    """Return a non-null boolean column that is true when a row fails at least one rule."""
    return expr(" OR ".join(f"({condition}) IS TRUE" for condition in rules.values()))


def failed_rules(rules: Rules = TRIP_RULES) -> Column:
    """Return the sorted, comma-separated names of the rules a row fails, or an empty string if it fails none."""
    return concat_ws(",", *[when(expr(rules[name]), name) for name in sorted(rules)])


def count_failures(
    rows: DataFrame, keys: Sequence[str] = PERIOD, rules: Rules = TRIP_RULES
) -> DataFrame:
    """Compute `total_records`, `failed_records` and `failed_percentage` per group and rule, including passing rules.

    All rules are counted in a single aggregation, and only its small result is unpivoted to one row per rule.
    """
    if rules.keys() >= TRIP_RULES.keys():
        require_columns(rows.columns, RULE_INPUT_COLUMNS, QUALITY_REPORT.name)
    count_exprs = [
        expr(f"count_if({condition}) AS {quoted(name)}")
        for name, condition in rules.items()
    ]
    return (
        rows.groupBy(*keys)
        .agg(count("*").alias("total_records"), *count_exprs)
        .unpivot([*keys, "total_records"], None, "rule_name", "failed_records")
        .select(*keys, "rule_name", "total_records", "failed_records")
        .withColumn(
            "failed_percentage", exact.percentage("failed_records", "total_records", 4)
        )
    )
