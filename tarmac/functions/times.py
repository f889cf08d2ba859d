"""Arithmetic on UTC TIMESTAMP_NTZ columns, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod, unix_date

MICROSECOND = timedelta(microseconds=1)


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function("div", timestamp - _epoch(), lit(MICROSECOND))


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return _epoch() + micros * lit(MICROSECOND)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration // MICROSECOND} microseconds"


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window of this duration that contains the timestamp."""
    return floor_div(epoch_micros(timestamp), duration // MICROSECOND)


def week_number(date: Column) -> Column:
    return floor_div(unix_date(date), 7)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01'")
