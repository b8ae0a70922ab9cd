"""Precondition errors raised before a job writes any data."""

from collections.abc import Sequence

from farelake.periods import Period


class MissingColumnsError(ValueError):
    """The input is missing columns required by a dataset."""

    def __init__(self, dataset: str, columns: Sequence[str]):
        super().__init__(
            f"{dataset} needs columns that its input lacks: {', '.join(columns)}"
        )
        self.dataset = dataset
        self.columns = list(columns)


class MissingPeriodsError(FileNotFoundError):
    """One or more of the requested months have no data."""

    def __init__(self, location: str, periods: Sequence[Period]):
        super().__init__(
            f"{location} has no data for {', '.join(map(str, periods))}; nothing was written"
        )
        self.periods = list(periods)


class MissingTableError(FileNotFoundError):
    """The table has not been built yet."""

    def __init__(self, path: str):
        super().__init__(f"No table is stored at {path}")


class UnfinishedChangeError(OSError):
    """A swap of the table's files is in progress or was interrupted."""

    def __init__(self, path: str):
        super().__init__(
            f"{path} is in the middle of a change; wait for its job, or run that job again if it stopped"
        )
