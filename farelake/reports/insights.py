"""Six insight reports on the gold trips table.

Each report aggregates the columns of `trip_facts`. The measures are additive, so a report accepts either trip-level
facts, scanning only the columns it uses, or facts that `run_insights` has pre-aggregated once for all six reports.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit

from farelake.functions import exact
from farelake.functions.bands import DISTANCE_BANDS
from farelake.lake import Lake
from farelake.operators.conform import union_all
from farelake.operators.shares import total_by_window
from farelake.periods import PERIOD
from farelake.schemas import GOLD_TRIPS
from farelake.session import run_concurrently
from farelake.sources.exports import Report
from farelake.sources.scratch import checkpoint

_DIMENSIONS = (*PERIOD, "pickup_date", "pickup_hour", "payment_type", "band")
_TALLY_COLUMNS = ("amounts", "distances")
_COUNT_COLUMNS = ("timed_trips", "seconds")


def trip_facts(trips: DataFrame) -> DataFrame:
    """Add the grouping dimensions and additive measures that the reports need to each trip."""
    return trips.withColumns(
        {
            "band": DISTANCE_BANDS.index("trip_distance"),
            "total_trips": lit(1),
            "amounts": exact.split("total_amount"),
            "distances": exact.split("trip_distance"),
            "timed_trips": expr("int(trip_duration_minutes IS NOT NULL)"),
            # Durations are whole seconds, which sum exactly, unlike fractional minutes.
            "seconds": expr("bigint(rint(trip_duration_minutes * 60))"),
        }
    )


def revenue_by_hour(facts: DataFrame) -> Report:
    """Report the average total amount, revenue and trip count per period and pickup hour."""
    keys = (*PERIOD, "pickup_hour")
    df = _sum_measures(facts, keys, "amounts").select(
        *keys,
        exact.mean("amounts", 2).alias("avg_total_amount"),
        exact.total("amounts", 2).alias("total_revenue"),
        "total_trips",
    )
    return Report("revenue_by_hour", df, keys)


def trips_by_day(facts: DataFrame) -> Report:
    """Report the trip count per pickup date, regardless of source file."""
    return Report(
        "trips_by_day", _sum_measures(facts, ("pickup_date",)), ("pickup_date",)
    )


def payment_distribution(
    facts: DataFrame, add_total: Callable = total_by_window
) -> Report:
    """Report each payment type's trip count and share of the period. `add_total` comes from `operators.shares`."""
    keys = (*PERIOD, "payment_type")
    share = exact.percentage("total_trips", "period_trips", 2)
    df = add_total(
        _sum_measures(facts, keys), PERIOD, "total_trips", "period_trips"
    ).select(*keys, "total_trips", share.alias("trip_share_percentage"))
    return Report(
        "payment_distribution", df, (*PERIOD, desc("total_trips"), "payment_type")
    )


def distance_amount_buckets(facts: DataFrame) -> Report:
    """Report the trip count, average distance, average total amount and revenue per distance band."""
    df = _sum_measures(facts, ("band",), "distances", "amounts").select(
        DISTANCE_BANDS.label("band").alias("distance_bucket"),
        "total_trips",
        exact.mean("distances", 2).alias("avg_trip_distance"),
        exact.mean("amounts", 2).alias("avg_total_amount"),
        exact.total("amounts", 2).alias("total_revenue"),
    )
    return Report("distance_amount_buckets", df, ("distance_bucket",))


def top_revenue_hours(facts: DataFrame, count: int = 20) -> Report:
    """Report the top `count` (period, pickup hour) pairs by revenue, breaking ties by earliest period and hour."""
    sort_keys = (desc("total_revenue"), *PERIOD, "pickup_hour")
    hourly_revenue = revenue_by_hour(facts).rows.drop("avg_total_amount")
    return Report(
        "top_revenue_hours", hourly_revenue.orderBy(*sort_keys).limit(count), sort_keys
    )


def avg_duration_by_month(facts: DataFrame) -> Report:
    """Report the average duration in minutes and trip count per period, including zero and negative durations."""
    avg_minutes = exact.ratio("seconds", "timed_trips * 60", 2)
    df = _sum_measures(facts, PERIOD, *_COUNT_COLUMNS).select(
        *PERIOD, avg_minutes.alias("avg_trip_duration_minutes"), "total_trips"
    )
    return Report("avg_duration_by_month", df, PERIOD)


INSIGHTS = (
    revenue_by_hour,
    trips_by_day,
    payment_distribution,
    distance_amount_buckets,
    top_revenue_hours,
    avg_duration_by_month,
)


def run_insights(lake: Lake, write: bool = True) -> dict[str, Report]:
    """Build all six reports from one scan of the gold trips table, and register that table as a SQL view.

    If `write` is true, each report also overwrites its CSV file in the lake's export directory.
    """
    lake.gold(GOLD_TRIPS).create_view(GOLD_TRIPS.name)
    facts = checkpoint(
        _sum_measures(
            trip_facts(lake.spark.table(GOLD_TRIPS.name)),
            _DIMENSIONS,
            *_TALLY_COLUMNS,
            *_COUNT_COLUMNS,
        )
    )
    reports = [build_report(facts) for build_report in INSIGHTS]
    if write:
        run_concurrently(
            lake.spark, lambda report: report.export(lake.exports), reports
        )
    return {report.name: report for report in reports}


def summarize_exports(reports: Mapping[str, Report], export_dir: str) -> DataFrame:
    """Return the row count and total trip count of each exported insight report."""
    agg_exprs = (
        F.count("*").alias("result_rows"),
        coalesce(F.sum("total_trips"), lit(0)).alias("total_trips"),
    )
    return union_all(
        [
            report.exported(export_dir).agg(lit(name).alias("insight"), *agg_exprs)
            for name, report in reports.items()
        ]
    )


def _sum_measures(facts: DataFrame, keys: tuple[str, ...], *measures: str) -> DataFrame:
    sums = [
        (exact.add(name) if name in _TALLY_COLUMNS else F.sum(name)).alias(name)
        for name in ("total_trips", *measures)
    ]
    return facts.groupBy(*keys).agg(*sums)
