"""Silver to gold: build the trip detail dataset and the two KPI datasets that analysts query."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from farelake.functions import exact
from farelake.lake import Lake
from farelake.operators.conform import conform
from farelake.periods import PERIOD, Months, Period
from farelake.plans.provenance import record_build
from farelake.plans.silver import read_silver
from farelake.schemas import GOLD_TRIPS, HOURLY_KPIS, MONTHLY_KPIS, YELLOW, Dataset
from farelake.session import run_concurrently
from farelake.sources.stored import OVERWRITE

GOLD_DATASETS = (GOLD_TRIPS, MONTHLY_KPIS, HOURLY_KPIS)


def trip_detail(silver: DataFrame) -> DataFrame:
    """Return one row per trip with the five required columns, followed by the analytic and lineage columns."""
    return conform(silver, GOLD_TRIPS)


def monthly_kpis(trips: DataFrame) -> DataFrame:
    """Compute the average amount, trip count and revenue per period. Null amounts are counted but not averaged."""
    return (
        trips.groupBy(*PERIOD)
        .agg(
            count("*").alias("total_trips"),
            exact.sum_state("total_amount").alias("amounts"),
        )
        .select(
            *PERIOD,
            exact.mean("amounts").alias("avg_total_amount"),
            "total_trips",
            exact.total("amounts").alias("total_revenue"),
        )
    )


def hourly_passenger_kpis(silver: DataFrame) -> DataFrame:
    """Compute the average passenger count and the trip count per period and `pickup_hour`."""
    return (
        silver.groupBy(*PERIOD, "pickup_hour")
        .agg(
            count("*").alias("total_trips"),
            exact.sum_state("passenger_count").alias("passengers"),
        )
        .select(
            *PERIOD,
            "pickup_hour",
            exact.mean("passengers").alias("avg_passenger_count"),
            "total_trips",
        )
    )


def build_gold(
    lake: Lake,
    year: int | None = None,
    months: Months | None = None,
    mode: str = OVERWRITE,
) -> dict[str, int]:
    """Build gold from silver for `year` and `months` (default: all) and return the row count per dataset."""
    return refresh_gold(lake, lake.silver.periods(year, months), mode)


def refresh_gold(
    lake: Lake,
    periods: Sequence[Period],
    mode: str = OVERWRITE,
    datasets: Sequence[Dataset] = GOLD_DATASETS,
) -> dict[str, int]:
    """Build gold for `periods` only. No KPI spans multiple periods, so the result matches a full rebuild."""
    silver = read_silver(
        lake,
        periods,
        required=(*YELLOW.required, *PERIOD, "pickup_hour"),
        reader="gold",
    )
    return store_gold(lake, silver, datasets, mode, periods)


def store_gold(
    lake: Lake,
    silver: DataFrame,
    datasets: Sequence[Dataset] = GOLD_DATASETS,
    mode: str = OVERWRITE,
    periods: Sequence[Period] = (),
) -> dict[str, int]:
    """Build `datasets` from silver, write them, register each as a view, and return their row counts.

    Silver is not cached between writes: each KPI scan reads one or two columns, which is cheaper than caching them all.
    """
    transforms = {
        GOLD_TRIPS: trip_detail,
        MONTHLY_KPIS: monthly_kpis,
        HOURLY_KPIS: hourly_passenger_kpis,
    }
    gold_dfs = {dataset: transforms[dataset](silver) for dataset in datasets}

    def write_dataset(dataset: Dataset) -> tuple[str, int]:
        result = lake.gold(dataset).write(gold_dfs[dataset], mode, periods)
        if dataset != GOLD_TRIPS and mode == OVERWRITE and periods:
            record_build(lake.gold(dataset), silver.inputFiles(), periods)
        lake.gold(dataset).create_view(dataset.name)
        return dataset.name, result.rows

    return dict(run_concurrently(lake.spark, write_dataset, datasets))
