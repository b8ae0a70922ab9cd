"""Trip and revenue trends. Window functions run over monthly or daily aggregates, never over individual trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    avg,
    bool_or,
    col,
    count,
    grouping_id,
    last_day,
    median,
    posexplode,
    sequence,
    unix_date,
    weekday,
    when,
)

from farelake.functions import clock, exact
from farelake.functions.months import period_label, period_number, period_start
from farelake.operators.shares import total_by_window
from farelake.periods import PERIOD, YEAR
from farelake.schemas import VENDOR


def kpi_cube(trips: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue and mean amount by period, vendor and payment type, with all subtotals.

    `rolled_up` is the grouping ID bitmask (4 = period, 2 = vendor, 1 = payment type), which distinguishes rolled-up
    dimensions from nulls in the data. Trips are pre-aggregated so the cube does not expand each one into eight rows.
    """
    base_totals = trips.groupBy(*PERIOD, VENDOR, "payment_type").agg(
        count("*").alias("trips"), exact.sum_state("total_amount").alias("amounts")
    )
    dimensions = ("file_period", VENDOR, "payment_type")
    cube = (
        base_totals.withColumn("file_period", period_label())
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("trips").alias("total_trips"),
            exact.add("amounts").alias("amounts"),
        )
    )
    return cube.select(
        "rolled_up",
        *dimensions,
        "total_trips",
        exact.total("amounts", 2).alias("total_revenue"),
        exact.mean("amounts", 2).alias("avg_total_amount"),
    )


def monthly_growth(trips: DataFrame) -> DataFrame:
    """Compute market share, growth over the previous calendar month and year-to-date revenue per vendor and period."""
    monthly_totals = trips.groupBy(VENDOR, *PERIOD).agg(
        count("*").alias("total_trips"),
        exact.sum_state("total_amount").alias("amounts"),
    )
    previous_month = (
        Window.partitionBy(VENDOR).orderBy(period_number()).rangeBetween(-1, -1)
    )
    year_to_date = Window.partitionBy(VENDOR, YEAR).orderBy(period_number())
    monthly_metrics = total_by_window(
        monthly_totals, PERIOD, "total_trips", "market_trips"
    ).withColumns(
        {
            "trips_before": F.max("total_trips").over(previous_month),
            "year_amounts": exact.add("amounts", year_to_date),
        }
    )
    current_trips = col("total_trips")
    previous_trips = col("trips_before")
    return monthly_metrics.select(
        VENDOR,
        *PERIOD,
        "total_trips",
        (100 * current_trips / col("market_trips")).alias("trip_share_percentage"),
        (100 * (current_trips - previous_trips) / previous_trips).alias(
            "trip_growth_percentage"
        ),
        exact.total_or_zero("amounts", 2).alias("total_revenue"),
        exact.total_or_zero("year_amounts", 2).alias("year_to_date_revenue"),
    )


def daily_series(trips: DataFrame) -> DataFrame:
    """Return daily trip counts and revenue for every ingested month, filling missing days with 0.

    Each daily total is exploded into its own date plus every date in its source file's month, which builds the date
    spine without a second scan.
    """
    totals = trips.groupBy(*PERIOD, clock.pickup_date().alias("day")).agg(
        count("*").alias("trips"), exact.sum_state("total_amount").alias("amounts")
    )
    day_and_date_spine = array_prepend(
        sequence(period_start(), last_day(period_start())), col("day")
    )
    exploded = totals.select(
        "trips", "amounts", posexplode(day_and_date_spine).alias("entry", "pickup_date")
    )
    is_total = col("entry") == 0
    daily_totals = exploded.groupBy("pickup_date").agg(
        bool_or(~is_total).alias("in_calendar"),
        F.sum(when(is_total, col("trips")).otherwise(0)).alias("total_trips"),
        exact.add("IF(entry = 0, amounts, NULL)").alias("amounts"),
    )
    return daily_totals.filter("in_calendar").select(
        "pickup_date",
        "total_trips",
        exact.total_or_zero("amounts", 2).alias("total_revenue"),
    )


def daily_trend(trips: DataFrame) -> DataFrame:
    """Return the daily series with a seven-day moving average and a seven-day lag of the trip count."""
    by_day = Window.orderBy(unix_date("pickup_date"))
    return daily_series(trips).withColumns(
        {
            "avg_trips_7d": avg("total_trips").over(by_day.rangeBetween(-6, 0)),
            "trips_week_before": F.max("total_trips").over(by_day.rangeBetween(-7, -7)),
        }
    )


def daily_volume_anomalies(trips: DataFrame, deviations: int = 5) -> DataFrame:
    """Flag daily trip counts more than `deviations` median absolute deviations above or below the weekday median."""
    by_weekday = Window.partitionBy(weekday("pickup_date"))
    delta = col("total_trips") - col("usual_trips")
    threshold = deviations * col("usual_deviation")
    return (
        daily_series(trips)
        .select(
            "pickup_date",
            "total_trips",
            median("total_trips").over(by_weekday).alias("usual_trips"),
        )
        .withColumn("usual_deviation", median(F.abs(delta)).over(by_weekday))
        .withColumn(
            "verdict",
            when(delta > threshold, "high")
            .when(delta < -threshold, "low")
            .otherwise("normal"),
        )
    )
