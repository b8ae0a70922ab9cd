"""Verify that the values in silver and gold exactly match those recomputed from bronze.

Row counts and run IDs cannot detect a file that was edited, restored from an old backup or written by faulty code.
A row-level comparison would shuffle all three layers. Fingerprints need one scan per layer and shuffle one row per day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from farelake.functions.fingerprints import fingerprint
from farelake.functions.months import in_periods
from farelake.lake import Lake
from farelake.operators.conform import union_all, union_with_schema_merge
from farelake.periods import PERIOD, Months, Period
from farelake.plans.gold import hourly_passenger_kpis, monthly_kpis
from farelake.plans.silver import silver_from_bronze
from farelake.schemas import (
    GOLD_TRIPS,
    HOURLY_KPIS,
    MONTHLY_KPIS,
    SILVER_TRIPS,
    Dataset,
)
from farelake.sources.lineage import LINEAGE_COLUMNS
from farelake.sources.stored import collect_periods

_DAY_KEYS = (*PERIOD, "pickup_date")


def compare_layers(
    lake: Lake, year: int | None = None, months: Months | None = None
) -> DataFrame:
    """Report each layer's row count and whether silver and gold trips match bronze, per bronze month and pickup date.

    Lineage columns are excluded, so unchanged days in a reissued month still match. `kpis_match` indicates
    whether both KPI datasets exactly match the KPIs recomputed from bronze for that month.
    """
    periods = lake.bronze.periods(year, months)
    if not periods:
        raise FileNotFoundError(
            f"{lake.bronze.path} has none of the months that were to be compared"
        )
    trips = silver_from_bronze(lake, periods)
    expected = _summarize_by_day(
        trips, "bronze_rows", silver_due=SILVER_TRIPS, gold_due=GOLD_TRIPS
    )
    silver = _summarize_by_day(
        lake.silver.read_present(periods), "silver_rows", silver_held=SILVER_TRIPS
    )
    gold = _summarize_by_day(
        lake.gold(GOLD_TRIPS).read_present(periods), "gold_rows", gold_held=GOLD_TRIPS
    )
    counts = [
        f"coalesce(sum({layer}_rows), 0) AS {layer}_rows"
        for layer in ("bronze", "silver", "gold")
    ]
    checks = [
        f"max({layer}_due) <=> max({layer}_held) AS {layer}_matches"
        for layer in ("silver", "gold")
    ]
    daily_df = (
        union_with_schema_merge([expected, silver, gold])
        .groupBy(*_DAY_KEYS)
        .agg(*map(expr, counts + checks))
    )
    return daily_df.withColumn(
        "kpis_match", ~in_periods(_find_kpi_mismatch_periods(lake, trips, periods))
    )


def _find_kpi_mismatch_periods(
    lake: Lake, trips: DataFrame, periods: list[Period]
) -> list[Period]:
    mismatches = []
    for dataset, transform in (
        (MONTHLY_KPIS, monthly_kpis),
        (HOURLY_KPIS, hourly_passenger_kpis),
    ):
        expected = transform(trips)
        actual = lake.gold(dataset).read_present(periods)
        union_df = expected.withColumn("lacking", lit(1)).unionByName(
            actual.withColumn("lacking", lit(-1))
        )
        diff_df = union_df.groupBy(*dataset.schema.names).agg(
            F.sum("lacking").alias("lacking")
        )
        mismatches.append(diff_df.filter("lacking != 0").select(*PERIOD))
    return collect_periods(union_all(mismatches))


def _summarize_by_day(
    trips: DataFrame, count_column: str, **datasets_by_alias: Dataset
) -> DataFrame:
    """Compute daily trip counts and fingerprints. Each keyword names a fingerprint over that dataset's columns."""
    excluded_columns = (*_DAY_KEYS, *LINEAGE_COLUMNS)
    fingerprint_aggs = [
        fingerprint(
            [
                column
                for column in dataset.schema.names
                if column not in excluded_columns
            ]
        ).alias(name)
        for name, dataset in datasets_by_alias.items()
    ]
    return trips.groupBy(*_DAY_KEYS).agg(
        count("*").alias(count_column), *fingerprint_aggs
    )
