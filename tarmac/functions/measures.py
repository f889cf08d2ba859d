"""Aggregates and ratios for reports, rounded to two decimal places, half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, try_divide

DECIMAL_PLACES = 2


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the rounded quotient, or null if the denominator is zero."""
    return F.round(try_divide(numerator, denominator), DECIMAL_PLACES)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`.

    Multiplying before dividing leaves only one inexact operation, so exact ties round correctly.
    """
    return rounded_ratio(part * 100, total)


def rounded_mean(value: Column) -> Column:
    """Return the rounded mean of the group's non-null values, or null if there are none."""
    return F.round(avg(value), DECIMAL_PLACES)


def percent_where(condition: Column) -> Column:
    """Return the percentage of the group's rows that meet the condition, treating null as false."""
    return percent(count_if(condition), count("*"))
