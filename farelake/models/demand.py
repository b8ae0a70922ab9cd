"""Week-ahead forecast of hourly pickups per zone."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    try_divide,
)

from farelake.functions import clock
from farelake.models.evaluation import Metrics, mean_squared_errors, store_figures
from farelake.schemas import ORIGIN, PICKUP

_ZONE = "LocationID"
_HOURS_PER_WEEK = 7 * 24
_RECENT_WEEKS = 4

# Smoothing priors for a zone's hour-of-day, hour-of-week and recent-level factors. Each is the number of trips at
# which the estimate lies halfway between the expected and the observed value.
_HOUR_PRIOR = 6.0
_SLOT_PRIOR = 100.0
_LEVEL_PRIOR = 200.0


def forecast_week(
    trips: DataFrame, zones: DataFrame, history_start: date, week_start: date
) -> DataFrame:
    """Forecast the 168 hours from `week_start` for each zone in `zones`, using pickups since `history_start`.

    The forecast is the zone's share of the citywide weekly profile, adjusted for the zone's hour-of-day and hour-of-week
    seasonality and scaled to the last four weeks. All trips are used, and each adjustment is weighted by sample size.
    `baseline_trips` is the zone's hourly mean. `actual_trips` is included only to evaluate both predictions.
    """
    history_days = (week_start - history_start).days
    if history_days < 7:
        raise ValueError("A forecast needs at least a week of history")
    recent_weeks = min(_RECENT_WEEKS, history_days // 7)
    slot = col("slot")
    # `slot` is the hour of the week, counted from the weekday of `week_start`, so the history ends on the last slot.
    occurrences = floor((history_days + floor(slot / 24)) / 7)
    grid_df = (
        zones.select(
            _ZONE, explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1))).alias("slot")
        )
        .join(
            _weekly_counts(trips, history_start, week_start, recent_weeks),
            [_ZONE, "slot"],
            "left",
        )
        .fillna(0, ["history", "recent", "actual_trips"])
    )

    slot_window = Window.partitionBy(slot)
    zone_window = Window.partitionBy(_ZONE)
    zone_hour_window = Window.partitionBy(_ZONE, slot % 24)
    zone_share = try_divide(
        F.sum("history").over(zone_window), F.sum("city_history").over(zone_window)
    )
    city_weekly_mean = F.sum(col("city_history") / occurrences).over(zone_window)
    expected_df = grid_df.withColumns(
        {
            "city_history": F.sum("history").over(slot_window),
            "city_recent": F.sum("recent").over(slot_window),
        }
    ).withColumns(
        {
            "baseline_trips": F.sum("history").over(zone_window) / (24 * history_days),
            "expected": zone_share * col("city_history"),
            "growth": try_divide(
                F.sum("city_recent").over(zone_window) / recent_weeks, city_weekly_mean
            ),
        }
    )
    history = col("history")
    expected = col("expected")
    hour_factor = _smoothed_ratio(
        F.sum(history).over(zone_hour_window),
        F.sum(expected).over(zone_hour_window),
        _HOUR_PRIOR,
    )
    slot_factor = _smoothed_ratio(history, expected, _SLOT_PRIOR)
    weekly_df = expected_df.withColumn("expected", expected * hour_factor)
    weekly_df = weekly_df.withColumn(
        "expected", expected * slot_factor / occurrences * col("growth")
    )
    forecast = expected * _smoothed_ratio(
        F.sum("recent").over(zone_window),
        recent_weeks * F.sum(expected).over(zone_window),
        _LEVEL_PRIOR,
    )
    return weekly_df.select(
        _ZONE,
        clock.hour_start(lit(week_start), slot).alias("hour_start"),
        "actual_trips",
        "baseline_trips",
        coalesce(forecast, lit(0.0)).alias("forecast_trips"),
    )


def evaluate(forecast_df: DataFrame, path: str) -> Metrics:
    """Report the MSE of the forecast and the baseline. Requires the actual trips for the forecast week."""
    errors = mean_squared_errors(
        forecast_df,
        "actual_trips",
        forecast=col("forecast_trips"),
        baseline=col("baseline_trips"),
    )
    return store_figures(forecast_df.sparkSession, path, "evaluation", errors)


def _smoothed_ratio(observed: Column, expected: Column, prior: float) -> Column:
    """Return the ratio of observed to expected trips, shrunk towards 1 for small counts."""
    return (observed + prior) / (expected + prior)


def _weekly_counts(
    trips: DataFrame, history_start: date, week_start: date, recent_weeks: int
) -> DataFrame:
    """Count trips per zone and slot for the full `history`, the `recent` weeks and the forecast week (`actual_trips`)."""
    start, end = (
        clock.wall_clock(day.isoformat())
        for day in (history_start, week_start + timedelta(weeks=1))
    )
    hour_offset = (
        datediff(clock.pickup_date(), lit(week_start)) * 24 + clock.pickup_hour()
    )
    return (
        trips.filter((col(PICKUP) >= start) & (col(PICKUP) < end))
        .groupBy(
            col(ORIGIN).alias(_ZONE), pmod(hour_offset, _HOURS_PER_WEEK).alias("slot")
        )
        .agg(
            count_if(hour_offset < 0).alias("history"),
            count_if(hour_offset.between(-recent_weeks * _HOURS_PER_WEEK, -1)).alias(
                "recent"
            ),
            count_if(hour_offset >= 0).alias("actual_trips"),
        )
    )
