"""Analytics queries over a directory of consolidated tables."""

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import (
    amounts,
    bridge,
    occupancy,
    riders,
    sketches,
    trends,
    zones,
)
from farelake.lake import Lake
from farelake.schemas import GREEN, YELLOW
from farelake.sources.tables import GREEN_TRIPS, read_trips, read_zones


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, revenue and mean amount by period, vendor and payment type, with all subtotals."""
    return trends.kpi_cube(read_trips(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's month-over-month growth, market share and year-to-date revenue."""
    return trends.monthly_growth(read_trips(spark, data_dir))


def mean_amount_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the month-over-month change in mean amount into distance mix and price effects."""
    return bridge.mean_amount_bridge(read_trips(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series of trip counts and revenue with a seven-day moving average."""
    return trends.daily_trend(read_trips(spark, data_dir))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose trip count is anomalous for their weekday."""
    return trends.daily_volume_anomalies(read_trips(spark, data_dir))


def fleet_hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean passenger count per pickup hour across the yellow and green services."""
    trips_by_service = {
        YELLOW: read_trips(spark, data_dir),
        GREEN: read_trips(spark, data_dir, GREEN_TRIPS),
    }
    return riders.fleet_hourly_passengers(trips_by_service)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand, occupancy and traffic speed for each hour of the week."""
    return riders.weekday_hour_profile(read_trips(spark, data_dir))


def tip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tip frequency and size for card payments."""
    return riders.tip_rates(read_trips(spark, data_dir))


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and 99th percentile of the total amount per period and distance band."""
    return amounts.amount_percentiles(read_trips(spark, data_dir))


def clipped_mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean amount per period and distance band, removing outliers by sigma clipping."""
    return amounts.clipped_mean_amount(read_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per day, a lower bound on the active fleet size."""
    return occupancy.peak_concurrent_trips(read_trips(spark, data_dir))


def top_zones_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pickup zones by revenue in each period."""
    return zones.top_zones_per_month(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly origin-destination matrix between boroughs."""
    return zones.borough_flows(read_trips(spark, data_dir), read_zones(spark, data_dir))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and 90th-percentile travel times by route and time of day."""
    return zones.route_travel_times(read_trips(spark, data_dir))


def route_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by revenue and compute their cumulative revenue share."""
    return zones.route_revenue_concentration(read_trips(spark, data_dir))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly net flow (arrivals minus departures) per zone."""
    return zones.zone_net_flow(read_trips(spark, data_dir))


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly medians and upper percentiles of amount, distance and duration."""
    return sketches.approximate_quantiles(read_trips(spark, data_dir))


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write daily route sketches under `root` and estimate distinct route counts per day, per month and overall."""
    daily_sketches = sketches.store_route_sketches(
        read_trips(spark, data_dir), Lake.at(spark, root).root
    )
    return sketches.distinct_routes(daily_sketches)


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each period's busiest routes with a frequent-items sketch."""
    return sketches.frequent_routes(read_trips(spark, data_dir))
