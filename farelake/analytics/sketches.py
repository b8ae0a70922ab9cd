"""Low-cost approximate aggregations with known error bounds, using mergeable sketches of bounded size.

Sketch aggregates evaluate their arguments in interpreted mode, so inputs are computed in a separate `select` to
benefit from code generation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    split,
    struct,
    xxhash64,
)

from farelake.functions import clock
from farelake.functions.months import month_label
from farelake.functions.routes import has_route
from farelake.periods import PERIOD
from farelake.schemas import DESTINATION, ORIGIN, PICKUP, ROUTE
from farelake.sources.parquet import replace_folder
from farelake.sources.storage import join


def approximate_quantiles(
    trips: DataFrame, percents: Sequence[int] = (50, 90, 99), accuracy: int = 4000
) -> DataFrame:
    """Estimate amount, distance and duration percentiles per period, with relative rank error at most 1/`accuracy`."""
    measures = {
        "total_amount": col("total_amount"),
        "trip_distance": col("trip_distance"),
        "trip_duration_minutes": clock.trip_minutes(),
    }
    fractions = [percent / 100 for percent in percents]
    summary_exprs = [
        struct(
            count(name).alias("value_count"),
            percentile_approx(name, fractions, accuracy).alias("estimates"),
        ).alias(name)
        for name in measures
    ]
    return (
        trips.select(
            *PERIOD, *[measure.alias(name) for name, measure in measures.items()]
        )
        .groupBy(*PERIOD)
        .agg(*summary_exprs)
        .unpivot(list(PERIOD), list(measures), "measure_name", "summary")
        .select("*", posexplode("summary.estimates").alias("level", "estimate"))
        .select(
            *PERIOD,
            "measure_name",
            get(lit(list(percents)), "level").alias("percent_level"),
            "summary.value_count",
            "estimate",
        )
    )


def store_route_sketches(
    trips: DataFrame, output_dir: str, precision: int = 14
) -> DataFrame:
    """Overwrite `<output_dir>/daily_route_sketches` with a HyperLogLog route sketch per pickup date and read it back.

    Each sketch has 2 ** `precision` registers: by default at most 16 KB, with a standard error of 0.8%.
    """
    daily_sketches = (
        trips.filter(has_route() & col(PICKUP).isNotNull())
        .select(
            clock.pickup_date().alias("pickup_date"), xxhash64(*ROUTE).alias("route")
        )
        .groupBy("pickup_date")
        .agg(
            count("*").alias("total_trips"),
            hll_sketch_agg("route", precision).alias("routes"),
        )
    )
    return replace_folder(daily_sketches, join(output_dir, "daily_route_sketches"))


def distinct_routes(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into trip counts and approximate distinct route counts per day, per month and overall."""
    date = col("pickup_date")
    grains = create_map(
        lit("day"),
        date.cast("string"),
        lit("month"),
        month_label(date),
        *[lit("all")] * 2,
    )
    return (
        sketches.select("total_trips", "routes", explode(grains).alias("grain", "span"))
        .groupBy("grain", "span")
        .agg(
            F.sum("total_trips").alias("total_trips"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("distinct_routes"),
        )
    )


def frequent_routes(trips: DataFrame, one_in: int = 500) -> DataFrame:
    """Find heavy hitters per period: all routes with a trip share above 1/`one_in`, and none below half that share.

    A frequent-items sketch with m counters has a count error of at most 3.5/m of the trips. The threshold is midway
    between the two shares, and m is large enough that the error cannot move a route from either share across it.
    """
    route = concat_ws(">", *[col(zone_col).cast("string") for zone_col in ROUTE])
    top_routes = call_function(
        "approx_top_k", col("route"), lit(2 * one_in), lit(16 * one_in)
    )
    zone_ids = split("item", ">")
    return (
        trips.filter(has_route())
        .select(*PERIOD, route.alias("route"))
        .groupBy(*PERIOD)
        .agg(count("*").alias("period_trips"), top_routes.alias("leaders"))
        .select(*PERIOD, "period_trips", inline("leaders"))
        .filter(col("count") * one_in > 0.75 * col("period_trips"))
        .select(
            *PERIOD,
            zone_ids[0].cast("bigint").alias(ORIGIN),
            zone_ids[1].cast("bigint").alias(DESTINATION),
            col("count").alias("estimated_trips"),
            "period_trips",
        )
    )
