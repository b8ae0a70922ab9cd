"""Passenger demand, trip speed and tipping analyses."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, hour, lit, try_divide

from farelake.functions import clock, exact
from farelake.functions.bands import DISTANCE_BANDS
from farelake.operators.conform import require_columns, union_all
from farelake.operators.ranks import quantile_position, values_at_ranks, integer_divide
from farelake.periods import PERIOD
from farelake.schemas import PICKUP, Service

CARD_PAYMENT_TYPE = 1


def has_recorded_tip() -> Column:
    """Return a predicate for trips with a valid tip amount, excluding cash (tips are not recorded) and reversals."""
    return (
        (col("payment_type") == CARD_PAYMENT_TYPE)
        & (col("fare_amount") > 0)
        & (col("tip_amount") >= 0)
    )


def fleet_hourly_passengers(trips_by_service: Mapping[Service, DataFrame]) -> DataFrame:
    """Compute trip counts per service and the mean passenger count across services, by period and pickup hour."""
    service_dfs = []
    for i, (service, trips) in enumerate(trips_by_service.items()):
        require_columns(trips.columns, service.required, f"The {service.name} service")
        service_dfs.append(
            trips.select(
                *PERIOD,
                hour(service.pickup).alias("pickup_hour"),
                col("passenger_count").cast("double"),
                lit(i).alias("service"),
            )
        )
    counts = [
        count_if(col("service") == i).alias(f"{svc.name}_count")
        for i, svc in enumerate(trips_by_service)
    ]
    return (
        union_all(service_dfs)
        .groupBy(*PERIOD, "pickup_hour")
        .agg(
            *counts,
            F.count("*").alias("total_trips"),
            exact.sum_state("passenger_count").alias("avg_passenger_count"),
        )
        .withColumn("avg_passenger_count", exact.mean("avg_passenger_count"))
    )


def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """Compute the trip count, mean passenger count and exact median speed for each hour of the week.

    The median speed uses only trips with a positive duration and distance.
    """
    keys = ["pickup_weekday", "pickup_hour"]
    dated_trips = trips.filter(col(PICKUP).isNotNull()).withColumns(
        {
            "pickup_weekday": clock.iso_weekday(clock.pickup_date()),
            "pickup_hour": clock.pickup_hour(),
        }
    )
    demand = dated_trips.groupBy(*keys).agg(
        F.count("*").alias("total_trips"),
        exact.sum_state("passenger_count").alias("passengers"),
    )
    seconds = clock.trip_seconds()
    miles = col("trip_distance")
    speeds = dated_trips.filter((seconds > 0) & (miles > 0)).withColumn(
        "mph", try_divide(miles, seconds / 3600)
    )
    median_positions = {
        "lower": quantile_position(1, 2),
        "upper": lambda count: integer_divide(count, 2) + 1,
    }
    return demand.join(
        values_at_ranks(speeds, keys, "mph", median_positions, resolution=256),
        keys,
        "left",
    ).select(
        *keys,
        "total_trips",
        exact.mean("passengers").alias("avg_passenger_count"),
        coalesce("value_count", lit(0)).alias("timed_trips"),
        ((col("lower") + col("upper")) / 2).alias("median_mph"),
    )


def tip_rates(trips: DataFrame) -> DataFrame:
    """Compute tip frequency and size for card payments, by pickup hour and distance band."""
    tip_totals = (
        trips.filter(has_recorded_tip())
        .groupBy(
            clock.pickup_hour().alias("pickup_hour"),
            DISTANCE_BANDS.index("trip_distance").alias("band"),
        )
        .agg(
            F.count("*").alias("card_trips"),
            count_if(col("tip_amount") > 0).alias("tipped_trips"),
            exact.sum_state("tip_amount").alias("tips"),
            exact.sum_state("fare_amount").alias("fares"),
        )
    )
    return tip_totals.select(
        "pickup_hour",
        DISTANCE_BANDS.label("band").alias("distance_bucket"),
        "card_trips",
        "tipped_trips",
        exact.mean("tips").alias("avg_tip"),
        try_divide(100 * exact.total("tips"), exact.total("fares")).alias(
            "tip_percentage"
        ),
    )
