"""Shared definitions of the aggregate metrics that reports compute over typed flights."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tarmac.functions.measures import percent_where, rounded_mean
from tarmac.schemas import LATE_THRESHOLD_MINUTES


def is_late() -> Column:
    return col("arr_delay") > LATE_THRESHOLD_MINUTES


def is_cancelled() -> Column:
    return col("cancelled").eqNullSafe(1)


_METRICS: dict[str, Callable[[], Column]] = {
    "total_flights": lambda: count("*"),
    "total_departures": lambda: count("*"),
    "late_flights": lambda: count_if(is_late()),
    "cancelled_flights": lambda: count_if(is_cancelled()),
    "late_pct": lambda: percent_where(is_late()),
    "cancel_rate": lambda: percent_where(is_cancelled()),
    "avg_dep_delay": lambda: rounded_mean(col("dep_delay")),
    "avg_arr_delay": lambda: rounded_mean(col("arr_delay")),
    # Partial aggregates for the means, for reports that roll up groups before dividing.
    "dep_delay_sum": lambda: F.sum("dep_delay"),
    "dep_delay_count": lambda: count("dep_delay"),
    "arr_delay_sum": lambda: F.sum("arr_delay"),
    "arr_delay_count": lambda: count("arr_delay"),
}


def figures(*names: str) -> list[Column]:
    """Return the named aggregates. Means and percentages are rounded to two decimals, and means ignore nulls."""
    return [_METRICS[name]().alias(name) for name in names]
