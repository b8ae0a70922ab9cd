"""Audits of trip billing and reported pickup and dropoff zones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    when,
)

from farelake.functions import exact
from farelake.functions.months import period_number_label, period_number
from farelake.functions.routes import has_route
from farelake.operators.joins import broadcast_if_small, prefilter_by_keys
from farelake.operators.ranks import quantile_position, values_at_ranks
from farelake.operators.sampling import stratified_sample
from farelake.periods import PERIOD
from farelake.schemas import CHARGES, ROUTE, TRIP_KEY, VENDOR


def match_refunds(trips: DataFrame) -> DataFrame:
    """Count the reversals, charges and unmatched reversals for each reversed trip and amount.

    Uses one aggregation rather than joining reversals to charges, which avoids join fan-out on duplicate trips.
    Reversals are rare, so trips without one are filtered out before the shuffle.
    """
    total = col("total_amount")
    keys = (*TRIP_KEY, "amount")
    billed_trips = trips.filter(total != 0).withColumn("amount", F.abs(total))
    counts = (
        prefilter_by_keys(billed_trips, billed_trips.filter(total < 0), keys)
        .groupBy(*keys)
        .agg(
            count_if(total < 0).alias("reversals"),
            count_if(total > 0).alias("charges"),
            F.min(when(total < 0, period_number())).alias("first_reversal"),
            F.min(when(total > 0, period_number())).alias("first_charge"),
        )
    )
    return counts.filter("reversals > 0").select(
        *keys,
        "reversals",
        "charges",
        greatest(col("reversals") - col("charges"), lit(0)).alias(
            "unmatched_reversals"
        ),
        period_number_label(col("first_reversal")).alias("reversal_period"),
        period_number_label(col("first_charge")).alias("charge_period"),
    )


def reconcile_fares(trips: DataFrame) -> DataFrame:
    """Count and sum the discrepancies between billed totals and itemized charges, per period and vendor."""
    negated_charges = [f"-coalesce({charge}, 0D) AS {charge}" for charge in CHARGES]
    discrepancy = col("gap")
    return (
        trips.selectExpr(*PERIOD, VENDOR, "total_amount", *negated_charges)
        .select(
            *PERIOD, VENDOR, exact.sum_to_cents(["total_amount", *CHARGES]).alias("gap")
        )
        .groupBy(*PERIOD, VENDOR)
        .agg(
            count("*").alias("total_trips"),
            count(discrepancy).alias("checked_trips"),
            count_if(discrepancy > 0).alias("over_trips"),
            count_if(discrepancy < 0).alias("under_trips"),
            exact.sum_state("gap").alias("net_gap"),
            exact.sum_state("abs(gap)").alias("absolute_gap"),
        )
        .withColumns(
            {name: exact.total_or_zero(name) for name in ("net_gap", "absolute_gap")}
        )
    )


def unknown_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickup and dropoff zone IDs (including null) missing from the lookup, with affected trips and revenue."""
    sides = ["pickup", "dropoff"]
    endpoints = trips.select(
        *PERIOD, "total_amount", posexplode(array(*ROUTE)).alias("end", "location_id")
    )
    monthly_totals = endpoints.groupBy("end", "location_id", *PERIOD).agg(
        count("*").alias("trips"), exact.sum_state("total_amount").alias("amounts")
    )
    return (
        monthly_totals.join(
            zones, monthly_totals["location_id"] == zones["LocationID"], "left_anti"
        )
        .groupBy(get(lit(sides), "end").alias("side"), "location_id")
        .agg(
            F.sum("trips").alias("total_trips"),
            exact.add("amounts").alias("total_revenue"),
            period_number_label(F.min(period_number())).alias("first_period"),
            period_number_label(F.max(period_number())).alias("last_period"),
        )
        .withColumn("total_revenue", exact.total("total_revenue", 2))
    )


def route_fare_outliers(
    trips: DataFrame, min_trips: int = 20, spreads: int = 3
) -> DataFrame:
    """Return trips whose fare is more than `spreads` interquartile ranges (IQR) outside their route's quartiles.

    Only positive fares are considered, and routes with fewer than `min_trips` of them are skipped.
    """
    fare = col("fare_amount")
    eligible_trips = trips.filter(has_route() & (fare > 0))
    quartiles = {
        "lower_quartile": quantile_position(1, 4),
        "upper_quartile": quantile_position(3, 4),
    }
    route_stats = (
        values_at_ranks(eligible_trips, ROUTE, "fare_amount", quartiles, resolution=8)
        .withColumnRenamed("value_count", "route_trips")
        .filter(col("route_trips") >= min_trips)
        .withColumns(
            {
                "low_fence": _outlier_bound(
                    "lower_quartile", "upper_quartile", spreads
                ),
                "high_fence": _outlier_bound(
                    "upper_quartile", "lower_quartile", spreads
                ),
            }
        )
    )
    too_high = fare > col("high_fence")
    too_low = fare < col("low_fence")
    return (
        eligible_trips.join(broadcast_if_small(route_stats), list(ROUTE))
        .filter(too_high | too_low)
        .select(
            *TRIP_KEY,
            fare,
            "route_trips",
            *quartiles,
            when(too_high, "high").otherwise("low").alias("side"),
        )
    )


def audit_sample(trips: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Return a deterministic, weighted sample for manual review, stratified to cover every period and payment type."""
    strata = (*PERIOD, "payment_type")
    return stratified_sample(
        trips.select(*strata, *TRIP_KEY, "total_amount"), strata, one_in, seed
    )


def _outlier_bound(quartile: str, opposite: str, spreads: int) -> Column:
    """Compute an IQR fence in decimal arithmetic, so that a fare exactly on the boundary compares equal to it."""
    bound_sql = f"{{0}} + ({{0}} - {{1}}) * {spreads}".format
    return expr(
        f"coalesce(double({bound_sql(exact.decimal_sql(quartile), exact.decimal_sql(opposite))}), {bound_sql(quartile, opposite)})"
    )
