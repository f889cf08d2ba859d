"""Lenient parsers for numbers, dates and times of day. Invalid values become null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, make_date, octet_length, substring, when

# An ASCII decimal number, optionally padded with spaces. A plain cast is too permissive: it also
# accepts 'NaN', 'Infinity', '12d' and hexadecimal.
DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def is_finite(number: Column) -> Column:
    """Check whether the number is neither NaN nor infinite. Returns null for null input."""
    return F.abs(number) < math.inf


def is_decimal(text: Column) -> Column:
    """Check whether the string is a valid decimal number of any magnitude."""
    return text.rlike(DECIMAL_PATTERN)


def is_float(text: Column) -> Column:
    """Check whether the string is a valid decimal number that fits in a 32-bit float.

    Nearly all values are short and unpadded, and skip the regex. This fast path is safe because any other
    string a cast accepts is padded, ends in a letter, or is hexadecimal (at least five characters).
    """
    can_skip_regex = (
        (octet_length(text) < 5)
        & (text >= "+")
        & substring(text, -1, 1).between("0", "9")
    )
    return (can_skip_regex | is_decimal(text)) & is_finite(
        text.try_cast("float")
    ).eqNullSafe(True)


def lenient_float(text: Column) -> Column:
    """Parse the string as a float, or return null if it is invalid (e.g. 'NA', '12 min', '1,204')."""
    return when(is_float(text), text.try_cast("float"))


def lenient_int(text: Column) -> Column:
    """Parse the string as a 32-bit int, truncating toward zero. Returns null if invalid or out of range."""
    return when(is_decimal(text), text.try_cast("double").try_cast("int"))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date, or return null if any part is null, the year is not four digits or the date is invalid."""
    is_leap_year = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    days_in_month = (
        when(month == 2, when(is_leap_year, 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    is_valid = (
        year.between(1000, 9999) & month.between(1, 12) & day.between(1, days_in_month)
    )
    return when(is_valid, make_date(year, month, day))


def clock_hour(hhmm: Column) -> Column:
    """Extract the hour from an HHMM time, treating 2400 as hour 0. Returns null for an invalid time."""
    is_valid = hhmm.between(0, 2400) & (hhmm % 100 <= 59)
    return when(is_valid, (floor(hhmm / 100) % 24).cast("int"))
