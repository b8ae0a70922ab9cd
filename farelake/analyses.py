"""Audits and analyses that run directly on a lake, registered under their table query names."""

from pyspark.sql import DataFrame

from farelake.analytics import (
    amounts,
    bridge,
    occupancy,
    riders,
    sketches,
    trends,
    zones,
)
from farelake.graph import communities, flow_rank, paths
from farelake.lake import Lake
from farelake.models import anomalies
from farelake.periods import Months
from farelake.plans.bronze import read_typed
from farelake.quality import audits, gaps, profiles, report, screening
from farelake.quality.rules import count_failures

_TRIP_ANALYSES = {
    "amount_percentiles": amounts.amount_percentiles,
    "approx_frequent_routes": sketches.frequent_routes,
    "approx_trip_quantiles": sketches.approximate_quantiles,
    "clean_vs_raw_kpis": screening.clean_vs_raw,
    "clipped_mean_amount": amounts.clipped_mean_amount,
    "column_profile": profiles.profile_columns,
    "daily_trend": trends.daily_trend,
    "daily_volume_anomalies": trends.daily_volume_anomalies,
    "distance_mix_drift": profiles.distance_mix_drift,
    "fare_reconciliation": audits.reconcile_fares,
    "kpi_cube": trends.kpi_cube,
    "mean_amount_bridge": bridge.mean_amount_bridge,
    "monthly_growth": trends.monthly_growth,
    "peak_concurrent_trips": occupancy.peak_concurrent_trips,
    "quality_by_vendor_day": report.failures_by_vendor_day,
    "quality_rule_overlaps": screening.rule_overlaps,
    "quality_trend": lambda trips: report.failure_trend(count_failures(trips)),
    "refund_matching": audits.match_refunds,
    "route_fare_outliers": audits.route_fare_outliers,
    "route_revenue_concentration": zones.route_revenue_concentration,
    "route_travel_times": zones.route_travel_times,
    "stratified_trip_sample": audits.audit_sample,
    "tip_rates": riders.tip_rates,
    "trip_anomaly_scores": anomalies.score_trips,
    "vendor_reporting_gaps": gaps.reporting_gaps,
    "weekday_hour_profile": riders.weekday_hour_profile,
    "zone_communities": communities.zone_communities,
    "zone_fastest_paths": lambda trips: paths.fastest_paths(paths.observed_legs(trips)),
    "zone_flow_rank": flow_rank.flow_rank,
    "zone_net_flow": zones.zone_net_flow,
}
_TRIP_ZONE_ANALYSES = {
    "borough_flows": zones.borough_flows,
    "top_zones_per_month": zones.top_zones_per_month,
    "unknown_zone_report": audits.unknown_zones,
}

ANALYSIS_NAMES = tuple(sorted(_TRIP_ANALYSES | _TRIP_ZONE_ANALYSES))


def analyse(
    lake: Lake, name: str, year: int | None = None, months: Months | None = None
) -> DataFrame:
    """Run one of `ANALYSIS_NAMES` on the lake's trips, optionally filtered by year and months.

    Trips are read from bronze, the only layer that retains the rate code and all eight charge columns.
    """
    if name not in ANALYSIS_NAMES:
        raise ValueError(
            f"There is no analysis {name!r}. Choose from {', '.join(ANALYSIS_NAMES)}"
        )
    trips = read_typed(lake, year, months)
    return (
        _TRIP_ANALYSES[name](trips)
        if name in _TRIP_ANALYSES
        else _TRIP_ZONE_ANALYSES[name](trips, lake.zones())
    )
