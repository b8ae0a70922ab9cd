"""Deployment configuration, stored in one TOML file so that all scheduled commands use the same settings."""

import tomllib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, fields
from pathlib import Path

from pyspark.sql import SparkSession

from farelake.lake import Lake
from farelake.periods import DEFAULT_MONTHS, DEFAULT_YEAR, make_periods
from farelake.quality.rules import TRIP_RULES, Rules

# Lake paths that can be overridden to point outside the data root.
CONFIGURABLE_PATHS = tuple(
    f.name.removesuffix("_path") for f in fields(Lake) if f.name.endswith("_path")
)


@dataclass(frozen=True)
class Config:
    """Lake paths, the months to load, and additional quality rules and Spark settings."""

    root: str | None = None
    year: int = DEFAULT_YEAR
    months: Sequence[int | str] = DEFAULT_MONTHS
    paths: Mapping[str, str] = field(default_factory=dict)
    rules: Rules = field(default_factory=dict)
    spark: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self):
        make_periods(self.year, self.months)
        _validate_keys("paths", self.paths, CONFIGURABLE_PATHS)
        if redefined := sorted(self.rules.keys() & TRIP_RULES.keys()):
            raise ValueError(
                f"Stored reports would change their meaning if {', '.join(redefined)} were redefined"
            )
        if any(isinstance(value, Mapping) for value in self.spark.values()):
            raise ValueError(
                'The names of Spark settings need quotes, as in "spark.sql.shuffle.partitions" = 2000'
            )

    @classmethod
    def read(cls, path: str) -> "Config":
        """Load a local TOML file. Unknown keys raise an error so that typos don't silently fall back to defaults."""
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        _validate_keys(path, settings, [f.name for f in fields(cls)])
        return cls(**settings)

    @property
    def all_rules(self) -> Rules:
        """The twelve built-in quality rules plus any configured rules."""
        return {**TRIP_RULES, **self.rules}

    def lake(self, spark: SparkSession) -> Lake:
        """Create a `Lake` from the configured root and path overrides."""
        if self.root is None:
            raise ValueError(
                "Name the lake's data root, with --root or as `root` in the configuration"
            )
        return Lake(
            spark,
            self.root,
            **{f"{name}_path": path for name, path in self.paths.items()},
        )


def _validate_keys(
    location: str, keys: Iterable[str], allowed_keys: Sequence[str]
) -> None:
    if unknown_keys := [key for key in keys if key not in allowed_keys]:
        raise ValueError(
            f"Unknown in {location}: {', '.join(unknown_keys)}. Choose from {', '.join(allowed_keys)}"
        )
