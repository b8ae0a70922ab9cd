"""Monthly reference periods. A row belongs to the month of its source file, regardless of its pickup time."""

from collections.abc import Iterable
from typing import NamedTuple

YEAR = "reference_year"
MONTH = "reference_month"
PERIOD = (YEAR, MONTH)

# The months a run processes by default.
DEFAULT_YEAR = 2023
DEFAULT_MONTHS = (1, 2, 3, 4, 5)

Months = Iterable[int | str]


class Period(NamedTuple):
    """One calendar month."""

    year: int
    month: int

    @classmethod
    def of(cls, year: int | str, month: int | str) -> "Period":
        """Build a period from user input, raising `ValueError` for a month outside 1-12."""
        return cls(int(year), parse_month(month))

    @property
    def month_text(self) -> str:
        """The zero-padded two-digit month, as stored in the lake."""
        return f"{self.month:02d}"

    @property
    def number(self) -> int:
        """A sequential month index; consecutive months differ by 1, including across year boundaries."""
        return self.year * 12 + self.month - 1

    def __str__(self) -> str:
        return f"{self.year}-{self.month_text}"


def parse_month(month: int | str) -> int:
    """Parse a value such as 5, '5' or '05' into a month number."""
    text = str(month).strip()
    if not text.isdecimal() or int(text) not in range(1, 13):
        raise ValueError(f"A month must be 1 to 12, not {month!r}")
    return int(text)


def make_periods(year: int | str, months: Months) -> list[Period]:
    """Return deduplicated periods for the given months of a year, preserving input order."""
    periods = list(dict.fromkeys(Period.of(year, month) for month in months))
    if not periods:
        raise ValueError("Name at least one month")
    return periods


def select_periods(
    periods: Iterable[Period], year: int | None = None, months: Months | None = None
) -> list[Period]:
    """Filter `periods` by `year` and `months`. An omitted or empty filter matches all periods."""
    selected_months = {parse_month(month) for month in months or ()}
    return [
        period
        for period in periods
        if (year is None or period.year == int(year))
        and (not selected_months or period.month in selected_months)
    ]
