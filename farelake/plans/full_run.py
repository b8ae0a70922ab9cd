"""The end-to-end pipeline, from landing files to exports."""

import logging
from collections.abc import Callable
from typing import NamedTuple, TypeVar

from farelake.lake import Lake
from farelake.periods import DEFAULT_MONTHS, DEFAULT_YEAR, Months
from farelake.plans.bronze import ingest_months
from farelake.plans.gold import build_gold
from farelake.plans.silver import transform_months
from farelake.quality.report import check_quality
from farelake.quality.rules import TRIP_RULES, Rules
from farelake.reports.answers import export_answers
from farelake.schemas import GOLD_TRIPS, YELLOW
from farelake.sources.lineage import new_run_id

log = logging.getLogger(__name__)

Outcome = TypeVar("Outcome")


class StageError(RuntimeError):
    """Raised when a pipeline stage fails. Downstream stages are not run."""

    def __init__(self, stage: str, reason: object):
        super().__init__(f"The {stage} stage failed: {reason}")
        self.stage = stage


class RunSummary(NamedTuple):
    """A run's output: row counts for each bronze and silver month, the report and each gold dataset, plus exports."""

    run_id: str
    bronze: dict[str, int]
    silver: dict[str, int]
    quality: int
    gold: dict[str, int]
    exports: list[str]


def run_all(
    lake: Lake,
    service: str = YELLOW.name,
    year: int = DEFAULT_YEAR,
    months: Months = DEFAULT_MONTHS,
    rules: Rules = TRIP_RULES,
) -> RunSummary:
    """Run the bronze, silver, quality, gold and export stages, stopping at the first failure.

    The pipeline is idempotent, so after a failure it can be rerun on the same paths. Each stage reads only the
    persisted upstream layer and overwrites whole months, and Spark keeps uncommitted files under names that readers
    skip. A rerun therefore gives the same result as a clean run, regardless of where the first attempt failed.
    """
    run_id, months = new_run_id(), list(months)
    bronze_counts = _stage(
        "bronze", lambda: ingest_months(lake, service, year, months, run_id=run_id)
    )
    silver_counts = _stage("silver", lambda: transform_months(lake, year, months))
    if silver_counts != bronze_counts:
        raise StageError(
            "silver", f"it wrote {silver_counts} rows, but bronze has {bronze_counts}"
        )
    quality_count = _stage(
        "quality", lambda: check_quality(lake, year, months, run_id=run_id, rules=rules)
    )
    gold_counts = _stage("gold", lambda: build_gold(lake, year, months))
    if gold_counts[GOLD_TRIPS.name] != sum(silver_counts.values()):
        raise StageError(
            "gold",
            f"it wrote {gold_counts[GOLD_TRIPS.name]} trips, but silver has {sum(silver_counts.values())}",
        )
    exports = _stage("export", lambda: list(export_answers(lake, year)))
    return RunSummary(
        run_id, bronze_counts, silver_counts, quality_count, gold_counts, exports
    )


def _stage(name: str, stage_fn: Callable[[], Outcome]) -> Outcome:
    try:
        result = stage_fn()
    except Exception as error:
        raise StageError(name, error) from error
    log.info("Finished the %s stage: %s", name, result)
    return result
