"""Expressions for parsing raw CSV lines that may have the wrong number of fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

from tarmac.functions.parsing import is_decimal

# Matches one field and its trailing comma. The group captures the contents of a fully quoted
# field, or otherwise everything up to the comma. Possessive quantifiers keep matching linear.
_FIELD_PATTERN = r'(?:"(?=(?:[^"]++|"")*+",))?((?<=")(?:[^"]++|"")*+|[^,]*+)"?,'

# Variant in which a pair of quotes escapes commas anywhere in a field.
_BALANCED_FIELD_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'

# Column types from narrowest to widest; each accepts all values of the preceding types.
TYPE_NAMES = ("int", "bigint", "double", "string")


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return trim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields. Enclosing double quotes escape commas and are stripped."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def split_balanced_fields(line: Column) -> Column:
    """Split a line with balanced quotes. Unlike in `split_fields`, quotes escape commas anywhere in a field."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_BALANCED_FIELD_PATTERN), 1)
    unquoted = transform(
        fields, lambda field: regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")
    )
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def field_value(fields: Column, index: int) -> Column:
    """Return one field from `split_fields` with doubled quotes unescaped, or null if it is empty or missing."""
    field = get(fields, index)
    return when(field != "", replace(field, lit('""'), lit('"')))


def count_fields(line: Column) -> Column:
    """Count the fields in the line, or return null if its double quotes are unbalanced."""

    def count_commas(text: Column) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(","), lit("")))

    outside_quotes = regexp_replace(line, '"[^"]*+"', "")
    return when(~line.contains('"'), count_commas(line) + 1).when(
        ~outside_quotes.contains('"'), count_commas(outside_quotes) + 1
    )


def narrowest_type(value: Column) -> Column:
    """Return the index in `TYPE_NAMES` of the narrowest type that can represent the string value."""
    integer_type = (
        when(value.try_cast("int").isNotNull(), TYPE_NAMES.index("int"))
        .when(value.try_cast("bigint").isNotNull(), TYPE_NAMES.index("bigint"))
        .otherwise(TYPE_NAMES.index("double"))
    )
    return (
        when(value.rlike(r"\A[+-]?\d++\z"), integer_type)
        .when(is_decimal(value) | (value == "NaN"), TYPE_NAMES.index("double"))
        .otherwise(TYPE_NAMES.index("string"))
    )
