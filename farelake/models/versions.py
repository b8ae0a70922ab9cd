"""Periodic training and monthly batch scoring of the trip models.

Each training run creates a version, `<root>/models/<name>/from=2023-05/<time>/`, trained only on earlier months.
A month is scored by the latest version not trained on it, which prevents data leakage when a reissued month is
rescored. The list of training months acts as a commit marker, so a partially written version is never used.
"""

import json
from collections.abc import Callable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from farelake.lake import Lake
from farelake.models import durations, fares, passengers, tips
from farelake.models.evaluation import Metrics
from farelake.periods import Period
from farelake.plans.bronze import read_typed_periods
from farelake.sources import storage

_MONTHS_FILE = "months.json"


class TripModel(NamedTuple):
    """A model's pipeline steps. `in_scope` filters the trips to score when `predict` does not filter its input."""

    train: Callable[..., None]
    predict: Callable[..., DataFrame]
    evaluate: Callable[[DataFrame, str], Metrics]
    in_scope: Callable[[DataFrame], DataFrame] = lambda trips: trips
    uses_zones: bool = True

    def lookups(self, lake: Lake) -> list[DataFrame]:
        """Return the lookup tables passed to `train` and `predict` between the trips and path arguments."""
        return [lake.zones()] if self.uses_zones else []


MODELS = {
    "fares": TripModel(fares.train, fares.predict, fares.evaluate, uses_zones=False),
    "durations": TripModel(
        durations.train,
        durations.predict,
        durations.evaluate,
        durations.plausible_durations,
    ),
    "tips": TripModel(tips.train, tips.predict, tips.evaluate, tips.card_trips),
    "passengers": TripModel(passengers.train, passengers.impute, passengers.evaluate),
}


def train_version(lake: Lake, model_name: str, cutoff: Period) -> str:
    """Train one of `MODELS` on all bronze months before `cutoff` and return the new version's path."""
    model = MODELS[model_name]
    training_periods = [period for period in lake.bronze.periods() if period < cutoff]
    if not training_periods:
        raise ValueError(f"Bronze has no month before {cutoff} to learn from")
    version_path = storage.join(
        lake.model(model_name), f"from={cutoff}", f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    )
    model.train(
        read_typed_periods(lake, training_periods), *model.lookups(lake), version_path
    )
    storage.write_text(
        lake.spark,
        storage.join(version_path, _MONTHS_FILE),
        json.dumps(list(map(str, training_periods))),
    )
    return version_path


def find_model_version(lake: Lake, model_name: str, period: Period) -> str:
    """Return the path of the latest complete version trained only on months before `period`."""
    marker_paths = storage.find_paths(
        lake.spark, lake.model(model_name), f"from=*/*/{_MONTHS_FILE}"
    )
    version_paths = [path.removesuffix(f"/{_MONTHS_FILE}") for path in marker_paths]
    eligible_paths = [
        path for path in version_paths if path.split("/")[-2] <= f"from={period}"
    ]
    if not eligible_paths:
        raise FileNotFoundError(
            f"{lake.model(model_name)} has no version that was trained only on months before {period}"
        )
    return max(eligible_paths)


def score_month(lake: Lake, model_name: str, period: Period) -> Metrics:
    """Score one month's trips, overwrite that month in `lake.scores(model_name)` and return evaluation metrics."""
    model = MODELS[model_name]
    version_path = find_model_version(lake, model_name, period)
    scores = lake.scores(model_name)
    lake.bronze.require([period])
    trips = model.in_scope(read_typed_periods(lake, [period]))
    scores.write(
        model.predict(trips, *model.lookups(lake), version_path), periods=[period]
    )
    return model.evaluate(scores.read_periods([period]), version_path)
