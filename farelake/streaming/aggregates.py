"""Streaming aggregations that keep stored totals up to date as trips arrive.

There is no watermark, because trips must be counted however late they arrive. State is still bounded, with one entry
per period rather than per trip. Sinks write totals rather than increments, so replaying a batch is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farelake.lake import Lake
from farelake.plans.gold import monthly_kpis
from farelake.quality.report import build_quality_report
from farelake.schemas import MONTHLY_KPIS
from farelake.streaming.feeds import for_each_batch


def stream_monthly_kpis(
    trips: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start a query that overwrites the monthly KPIs for the periods affected by each micro-batch of `trips`."""
    table = lake.gold(MONTHLY_KPIS)
    return for_each_batch(
        monthly_kpis(trips),
        lambda kpis, _: table.write(kpis),
        lake.progress("monthly_kpis"),
        interval,
    )


def stream_quality_report(
    trips: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start a query that overwrites the quality report for the periods affected by each micro-batch of `trips`."""
    table = lake.quality_report
    return for_each_batch(
        build_quality_report(trips),
        lambda report, _: table.write(report),
        lake.progress("quality"),
        interval,
    )
