"""Spark SQL reports for analysts who query the views. Each returns the same rows as its DataFrame API equivalent.

Both versions sum amounts with the expressions in `functions.exact`, so they also match on huge and non-finite values.
"""

from pyspark.sql import DataFrame

from farelake.functions import exact
from farelake.functions.bands import DISTANCE_BANDS
from farelake.lake import Lake
from farelake.periods import DEFAULT_YEAR
from farelake.plans.gold import GOLD_DATASETS
from farelake.schemas import QUALITY_REPORT

_HOURLY_TOTALS_SQL = f"""
    SELECT reference_year, reference_month, pickup_hour, count(*) AS total_trips,
           {exact.sum_state_sql("total_amount")} AS amounts
    FROM gold_yellow_trips
    GROUP BY ALL
"""

STATEMENTS = {
    "monthly_amount": """
        SELECT reference_year, reference_month, round(avg_total_amount, 2) AS avg_total_amount,
               total_trips, round(total_revenue, 2) AS total_revenue
        FROM gold_monthly_yellow_kpis
        ORDER BY ALL
    """,
    "may_passengers": """
        SELECT pickup_hour, round(avg_passenger_count, 2) AS avg_passenger_count, total_trips
        FROM gold_hourly_passenger_kpis
        WHERE (reference_year, reference_month) = (:year, '05')
        ORDER BY ALL
    """,
    "revenue_by_hour": f"""
        SELECT reference_year, reference_month, pickup_hour, {exact.mean_sql("amounts", 2)} AS avg_total_amount,
               {exact.total_sql("amounts", 2)} AS total_revenue, total_trips
        FROM ({_HOURLY_TOTALS_SQL})
        ORDER BY ALL
    """,
    "trips_by_day": """
        SELECT pickup_date, count(*) AS total_trips FROM gold_yellow_trips GROUP BY ALL ORDER BY ALL
    """,
    "payment_distribution": """
        WITH payments AS (
            SELECT reference_year, reference_month, payment_type, count(*) AS total_trips
            FROM gold_yellow_trips
            GROUP BY ALL
        )
        SELECT *,
               round((100 * total_trips)::decimal(38,18) / sum(total_trips) OVER period, 2)::double
                   AS trip_share_percentage
        FROM payments
        WINDOW period AS (PARTITION BY reference_year, reference_month)
        ORDER BY reference_year, reference_month, total_trips DESC, payment_type
    """,
    "distance_amount_buckets": f"""
        WITH bands AS (
            SELECT {DISTANCE_BANDS.label_sql("trip_distance")} AS distance_bucket, count(*) AS total_trips,
                   {exact.sum_state_sql("trip_distance")} AS distances, {exact.sum_state_sql("total_amount")} AS amounts
            FROM gold_yellow_trips
            GROUP BY ALL
        )
        SELECT distance_bucket, total_trips, {exact.mean_sql("distances", 2)} AS avg_trip_distance,
               {exact.mean_sql("amounts", 2)} AS avg_total_amount, {exact.total_sql("amounts", 2)} AS total_revenue
        FROM bands
        ORDER BY ALL
    """,
    "top_revenue_hours": f"""
        SELECT reference_year, reference_month, pickup_hour, {exact.total_sql("amounts", 2)} AS total_revenue,
               total_trips
        FROM ({_HOURLY_TOTALS_SQL})
        ORDER BY total_revenue DESC, reference_year, reference_month, pickup_hour
        LIMIT 20
    """,
    "avg_duration_by_month": """
        SELECT reference_year, reference_month,
               round(try_divide(sum(rint(trip_duration_minutes * 60)::bigint)::decimal(38,18),
                                60 * count(trip_duration_minutes)), 2)::double AS avg_trip_duration_minutes,
               count(*) AS total_trips
        FROM gold_yellow_trips
        GROUP BY ALL
        ORDER BY ALL
    """,
    "monthly_overview": """
        WITH detail AS (
            SELECT reference_year, reference_month, count(*) AS detail_rows FROM gold_yellow_trips GROUP BY ALL
        ), peaks AS (
            SELECT reference_year, reference_month,
                   max_by(struct(pickup_hour, total_trips, avg_passenger_count), (total_trips, -pickup_hour)) AS peak
            FROM gold_hourly_passenger_kpis
            WHERE pickup_hour IS NOT NULL
            GROUP BY ALL
        )
        SELECT reference_year, reference_month, detail_rows, total_trips, avg_total_amount,
               peak.pickup_hour AS peak_hour, peak.total_trips AS peak_hour_trips,
               peak.avg_passenger_count AS peak_hour_passengers
        FROM gold_monthly_yellow_kpis
        LEFT JOIN detail USING (reference_year, reference_month)
        LEFT JOIN peaks USING (reference_year, reference_month)
        ORDER BY ALL
    """,
    "quality_listing": """
        SELECT reference_year, reference_month, rule_name, total_records, failed_records, failed_percentage
        FROM quality_yellow_trips_report
        ORDER BY ALL
    """,
    "quality_worst_rules": """
        SELECT reference_year, reference_month, rule_name, failed_records, failed_percentage
        FROM quality_yellow_trips_report
        WHERE failed_records > 0
        ORDER BY failed_percentage DESC, failed_records DESC, reference_year, reference_month, rule_name
        LIMIT 50
    """,
}


def create_views(lake: Lake) -> None:
    """Register a temp view for each gold dataset and the quality report, dropping the view if its table is missing."""
    tables = {dataset.name: lake.gold(dataset) for dataset in GOLD_DATASETS}
    for name, table in (tables | {QUALITY_REPORT.name: lake.quality_report}).items():
        if table.exists():
            table.create_view(name)
        else:
            lake.spark.catalog.dropTempView(name)


def run_sql(lake: Lake, statement: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Run a named query from `STATEMENTS`, or raw SQL, against the lake's views, binding `year` to `:year`."""
    create_views(lake)
    return lake.spark.sql(STATEMENTS.get(statement, statement), {"year": year})
