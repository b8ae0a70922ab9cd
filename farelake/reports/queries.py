"""Report jobs over a directory of consolidated tables. Layers and exports go under `root` (default: scratch space)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from farelake.functions import clock
from farelake.lake import Lake
from farelake.operators.shares import total_by_join
from farelake.periods import DEFAULT_MONTHS, DEFAULT_YEAR, Months, make_periods
from farelake.plans import gold
from farelake.plans.silver import DERIVED_COLUMNS, to_silver
from farelake.quality.report import build_quality_report
from farelake.reports import answers, insights
from farelake.reports.statements import run_sql
from farelake.schemas import GOLD_TRIPS, HOURLY_KPIS, MONTHLY_KPIS
from farelake.sources.tables import period_filter, read_with_lineage, read_trips


def monthly_avg_total_amount(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the monthly KPIs, then export and return the average total amount per trip for each month."""
    lake = Lake.at(spark, root)
    gold.store_gold(lake, read_trips(spark, data_dir), [MONTHLY_KPIS])
    report = answers.monthly_amount(lake.gold(MONTHLY_KPIS).read())
    report.export(lake.exports)
    return report.sorted()


def may_hourly_avg_passengers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write May's hourly KPIs, then export and return the average passenger count by pickup hour."""
    lake = Lake.at(spark, root)
    trips = read_trips(spark, data_dir, files=period_filter([answers.MAY]))
    gold.store_gold(
        lake, trips.withColumn("pickup_hour", clock.pickup_hour()), [HOURLY_KPIS]
    )
    report = answers.may_passengers(lake.gold(HOURLY_KPIS).read())
    report.export(lake.exports)
    return report.sorted()


def answers_export(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    year: int = DEFAULT_YEAR,
    months: Months = DEFAULT_MONTHS,
) -> DataFrame:
    """Write the KPIs and quality report for the given months, export the reports, and return the exported rows."""
    lake = Lake.at(spark, root)
    silver = to_silver(
        read_with_lineage(
            spark, data_dir, files=period_filter(make_periods(year, months))
        )
    )
    gold.store_gold(lake, silver, [MONTHLY_KPIS, HOURLY_KPIS])
    lake.quality_report.write(build_quality_report(silver))
    return answers.list_exported_rows(answers.export_answers(lake, year), lake.exports)


def insights_run(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the gold trips table, export the six insight reports, and return the row and trip counts of each."""
    lake = Lake.at(spark, root)
    gold.store_gold(lake, to_silver(read_with_lineage(spark, data_dir)), [GOLD_TRIPS])
    return insights.summarize_exports(insights.run_insights(lake), lake.exports)


def gold_sql_views(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the three gold datasets and run the monthly overview SQL query against their views."""
    lake = Lake.at(spark, root)
    gold.store_gold(lake, to_silver(read_with_lineage(spark, data_dir)))
    return run_sql(lake, "monthly_overview")


def revenue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average total amount and revenue per period and pickup hour."""
    return insights.revenue_by_hour(_load_trip_facts(spark, data_dir)).sorted()


def trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily trip volume."""
    return insights.trips_by_day(_load_trip_facts(spark, data_dir)).sorted()


def payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment type's trip count and share of the period."""
    return insights.payment_distribution(_load_trip_facts(spark, data_dir)).sorted()


def payment_share_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment distribution using a join for the period totals, which suits high-cardinality categories."""
    return insights.payment_distribution(
        _load_trip_facts(spark, data_dir), total_by_join
    ).sorted()


def distance_amount_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, average distance, average total amount and revenue per distance band."""
    return insights.distance_amount_buckets(_load_trip_facts(spark, data_dir)).sorted()


def top_revenue_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 (period, pickup hour) pairs by revenue."""
    return insights.top_revenue_hours(_load_trip_facts(spark, data_dir)).sorted()


def avg_duration_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average trip duration per period."""
    return insights.avg_duration_by_month(_load_trip_facts(spark, data_dir)).sorted()


def _load_trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    gold_exprs = DERIVED_COLUMNS | {"payment_type": "TRY_CAST(payment_type AS INT)"}
    trips = read_trips(spark, data_dir).withColumns(
        {name: expr(sql) for name, sql in gold_exprs.items()}
    )
    return insights.trip_facts(trips)
