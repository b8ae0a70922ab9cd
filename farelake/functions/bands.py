"""Bin numeric values into labelled bands."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, lit


@dataclass(frozen=True)
class Bands:
    """Half-open bands defined by ascending `bounds`. A value equal to a bound falls in the higher band.

    `labels` must have one more entry than `bounds`. Nulls are assigned to a separate, final band.
    """

    bounds: tuple[float, ...]
    labels: tuple[str, ...]
    null_label: str = "unknown"

    def __post_init__(self):
        if len(self.labels) != len(self.bounds) + 1 or list(self.bounds) != sorted(
            self.bounds
        ):
            raise ValueError(
                "Bands need ascending bounds and one label more than bounds"
            )

    def __len__(self) -> int:
        return len(self.labels) + 1

    def index(self, measure: str) -> Column:
        """Return a value's band index. Group by the index and add labels afterwards, since integers hash faster."""
        return expr(self._case(measure, range(len(self))))

    def label(self, index: Column | str) -> Column:
        """Return the label for a band index."""
        return get(lit([*self.labels, self.null_label]), index)

    def label_sql(self, measure: str) -> str:
        """Return SQL for a value's band label."""
        return self._case(measure, [*self.labels, self.null_label])

    def _case(self, measure: str, results: Sequence[int | str]) -> str:
        *bounded, else_result, null_result = results
        branches = " ".join(
            f"WHEN {measure} < {bound} THEN {result!r}"
            for bound, result in zip(self.bounds, bounded)
        )
        return f"CASE WHEN {measure} IS NULL THEN {null_result!r} {branches} ELSE {else_result!r} END"


# Trip distance in miles. The labels sort in band order.
DISTANCE_BANDS = Bands(
    bounds=(1, 3, 5, 10),
    labels=(
        "00_<1_mile",
        "01_1_to_3_miles",
        "02_3_to_5_miles",
        "03_5_to_10_miles",
        "04_10_plus_miles",
    ),
)
