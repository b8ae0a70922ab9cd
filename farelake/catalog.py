"""The jobs that run on a folder of consolidated tables: the public functions of each package's `queries` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from farelake.analytics import queries as analytics
from farelake.graph import queries as graph
from farelake.maintenance import queries as maintenance
from farelake.models import queries as models
from farelake.plans import queries as plans
from farelake.quality import queries as quality
from farelake.reports import queries as reports


def table_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every such job by name. Each takes a session and the folder."""
    return {
        name: function
        for module in (plans, reports, quality, maintenance, analytics, graph, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
