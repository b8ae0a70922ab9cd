"""Expressions for routes, which are ordered (pickup zone, dropoff zone) pairs."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from farelake.schemas import DESTINATION, ORIGIN


def has_route() -> Column:
    """Return whether the pickup and dropoff zones are both non-null."""
    return expr(f"{ORIGIN} IS NOT NULL AND {DESTINATION} IS NOT NULL")
