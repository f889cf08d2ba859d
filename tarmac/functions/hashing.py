"""MD5-based hashes. Unlike Spark's native hashes, they are reproducible in any other system."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    conv,
    lit,
    md5,
    octet_length,
    substring,
    when,
)

BUCKETS = 10_000


def hex_to_long(digest: Column, num_digits: int, start: int = 1) -> Column:
    """Convert a substring of a hex digest, at most 15 digits long, to a bigint."""
    return conv(substring(digest, start, num_digits), 16, 10).cast("bigint")


def hash_bucket(key: Column, salt: str, seed: int) -> Column:
    """Hash the key to a deterministic bucket from 0 to `BUCKETS` - 1.

    Use a different salt for each purpose. If sampling and splitting shared a salt, a 10% sample
    would fall entirely within an 80% training set.
    """
    salted_key = concat(lit(f"{salt}:{seed}:"), key.cast("string"))
    return hex_to_long(md5(salted_key), 8) % BUCKETS


def serialize_row(*values: Column) -> Column:
    """Serialize the values into a single unambiguous string.

    Each value is prefixed with its length in bytes and a colon; a null is written as 'N'.
    """
    parts = []
    for value in values:
        text = value.cast("string")
        parts += [
            coalesce(octet_length(text).cast("string"), lit("N")),
            when(value.isNotNull(), ":"),
            text,
        ]
    return concat_ws("", *parts)
