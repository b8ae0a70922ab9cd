"""Origin-destination analyses by zone, borough and route."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    floor,
    hour,
    lit,
    nanvl,
    rint,
    row_number,
    stack,
)

from farelake.functions import clock, exact
from farelake.functions.routes import has_route
from farelake.operators.joins import broadcast_if_small
from farelake.operators.ranks import (
    quantile_position,
    running_totals,
    value_bucket,
    values_at_ranks,
)
from farelake.periods import PERIOD
from farelake.schemas import DESTINATION, DROPOFF, ORIGIN, PICKUP, ROUTE

AIRPORT = "Airport"


def with_zone_details(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `pickup_borough`, `pickup_area`, `dropoff_borough` and `dropoff_area`; null for unmatched zone IDs."""
    lookup = broadcast_if_small(zones.select("LocationID", "Borough", "service_zone"))
    for prefix, join_key in (("pickup", ORIGIN), ("dropoff", DESTINATION)):
        trips = trips.join(
            lookup.toDF(join_key, f"{prefix}_borough", f"{prefix}_area"),
            join_key,
            "left",
        )
    return trips


def top_zones_per_month(
    trips: DataFrame, zones: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top `count` pickup zones by revenue in each period, breaking ties by lowest zone ID."""
    rank_window = Window.partitionBy(*PERIOD).orderBy(desc("total_revenue"), ORIGIN)
    top_zones = (
        _aggregate_trips_and_revenue(
            trips.filter(col(ORIGIN).isNotNull()), *PERIOD, ORIGIN
        )
        .withColumn("zone_rank", row_number().over(rank_window))
        .filter(col("zone_rank") <= count)
    )
    return top_zones.join(
        zones.withColumnRenamed("LocationID", ORIGIN), ORIGIN, "left"
    ).select(
        *PERIOD,
        "zone_rank",
        ORIGIN,
        "Borough",
        "zone_name",
        "total_trips",
        "total_revenue",
    )


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate total trips, trips to or from an airport, and revenue by period and borough pair."""
    is_airport_trip = (col("pickup_area") == AIRPORT) | (col("dropoff_area") == AIRPORT)
    return (
        with_zone_details(trips, zones)
        .groupBy(*PERIOD, "pickup_borough", "dropoff_borough")
        .agg(
            F.count("*").alias("total_trips"),
            count_if(is_airport_trip).alias("airport_trips"),
            exact.sum_state("total_amount").alias("total_revenue"),
        )
        .withColumn("total_revenue", exact.total("total_revenue", 2))
    )


def timed_routes(trips: DataFrame) -> DataFrame:
    """Filter to trips with both zone IDs and a positive duration, adding the duration as `seconds`."""
    return trips.withColumn("seconds", clock.trip_seconds()).filter(
        has_route() & (col("seconds") > 0)
    )


def route_travel_times(trips: DataFrame) -> DataFrame:
    """Compute the exact median and 90th-percentile travel time per route and six-hour time-of-day bucket."""
    durations = timed_routes(trips).withColumn(
        "day_part", floor(clock.pickup_hour() / 6).cast("int")
    )
    positions = {
        "median_seconds": quantile_position(1, 2),
        "p90_seconds": quantile_position(9, 10),
    }
    percentiles = values_at_ranks(
        durations, (*ROUTE, "day_part"), "seconds", positions, resolution=8
    )
    return percentiles.withColumnRenamed("value_count", "total_trips")


def route_revenue_concentration(trips: DataFrame) -> DataFrame:
    """Rank routes with positive revenue in descending order and compute their cumulative percentage of revenue."""
    revenue = col("total_revenue")
    routes = _aggregate_trips_and_revenue(trips.filter(has_route()), *ROUTE).filter(
        revenue > 0
    )
    ranked = running_totals(
        routes,
        -nanvl(value_bucket("total_revenue", resolution=16), lit(float("inf"))),
        [revenue.desc(), *ROUTE],
        {"route_rank": lit(1), "cents": rint(revenue * 100)},
    )
    share = col("cents") / col("cents_overall")
    return ranked.select(
        *ROUTE,
        "route_rank",
        "total_trips",
        revenue,
        (100 * share).alias("cumulative_percentage"),
    )


def zone_net_flow(trips: DataFrame) -> DataFrame:
    """Compute net flow (arrivals minus departures) per zone and hour, with a running total that resets at midnight."""
    events = trips.select(
        stack(
            lit(2), ORIGIN, PICKUP, lit(False), DESTINATION, DROPOFF, lit(True)
        ).alias("location_id", "time", "arrives")
    ).dropna()
    counts = events.groupBy(
        "location_id",
        col("time").cast("date").alias("date"),
        hour("time").alias("hour"),
    ).agg(
        count_if(~col("arrives")).alias("departures"),
        count_if("arrives").alias("arrivals"),
    )
    net_flow = col("arrivals") - col("departures")
    return counts.select(
        "location_id",
        clock.hour_start(col("date"), col("hour")).alias("hour_start"),
        "departures",
        "arrivals",
        net_flow.alias("net_flow"),
        F.sum(net_flow)
        .over(Window.partitionBy("location_id", "date").orderBy("hour"))
        .alias("day_balance"),
    )


def _aggregate_trips_and_revenue(trips: DataFrame, *keys: str) -> DataFrame:
    return (
        trips.groupBy(*keys)
        .agg(
            F.count("*").alias("total_trips"),
            exact.sum_state("total_amount").alias("total_revenue"),
        )
        .withColumn("total_revenue", exact.total_or_zero("total_revenue", 2))
    )
