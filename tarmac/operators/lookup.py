"""Join a large fact table, whose keys may be heavily skewed, to a lookup table."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tarmac.workspace import cached

BROADCAST_LIMIT_BYTES = 32 * 2**20

_STREAM_SALTS = 8
_BYTES_PER_FIELD = 16
# A nested value occupies an 8-byte slot in memory and at least 2 bytes as JSON.
_BYTES_PER_JSON_BYTE = 4


def may_broadcast(size_in_bytes: int) -> bool:
    return size_in_bytes <= BROADCAST_LIMIT_BYTES


def estimate_row_bytes(schema: StructType) -> Column:
    """Return a conservative estimate of a row's size in a hash table, in bytes."""
    size = lit(_BYTES_PER_FIELD * (len(schema) + 1)).cast("bigint")
    for field in schema:
        value = col(field.name)
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            size += _BYTES_PER_JSON_BYTE * coalesce(
                octet_length(to_json(value)), lit(0)
            )
        elif isinstance(field.dataType, StringType | BinaryType):
            size += coalesce(octet_length(value), lit(0))
    return size


@dataclass(frozen=True)
class Lookup:
    """A lookup table, and whether it is known to be small enough to broadcast."""

    table: DataFrame
    small: bool

    @classmethod
    def measured(cls, table: DataFrame) -> Self:
        """Create a lookup, estimating its in-memory size with one scan. File size is unreliable due to compression."""
        size = table.agg(F.sum(estimate_row_bytes(table.schema))).collect()[0][0]
        return cls(table, may_broadcast(size or 0))

    def attach(
        self, fact_df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the fact table to the lookup on columns of the same name.

        A small lookup is broadcast, which avoids shuffling the fact table. A large one uses a salted join based on
        the fact table's key counts: each hot key gets salts in proportion to its share of the rows, and only the
        lookup rows of hot keys are replicated. A stream cannot be counted, so every key gets a fixed number of
        salts. Duplicate lookup keys produce duplicate matches.
        """
        if self.small:
            return fact_df.join(broadcast(self.table), list(on), how)
        # Cast the join keys to the fact table's types so that both sides hash them identically.
        key_hash = xxhash64(
            *(col(name).try_cast(fact_df.schema[name].dataType) for name in on)
        )
        num_salts = (
            lit(_STREAM_SALTS)
            if fact_df.isStreaming
            else _salt_count(fact_df, key_hash)
        )
        salted_df = fact_df.withColumn("_salt", spark_partition_id() % num_salts)
        replicated_df = self.table.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
            "_salt"
        )

    def restrict(self, fact_df: DataFrame) -> DataFrame:
        """Filter the fact table with a null-safe semi join on all of the lookup's columns."""
        join_key = struct(*self.table.columns).alias("_key")
        key_lookup = Lookup(self.table.select(join_key), self.small)
        return key_lookup.attach(
            fact_df.select("*", join_key), ["_key"], "left_semi"
        ).drop("_key")


def enrich(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    fact_key: str,
    lookup_key: str,
    how: str = "left",
) -> DataFrame:
    """Add the lookup's columns, including its key, to each fact row. Null keys never match."""
    keyed_df = lookup_df.withColumn(fact_key, col(lookup_key))
    return Lookup.measured(keyed_df).attach(fact_df, [fact_key], how)


def _salt_count(fact_df: DataFrame, key_hash: Column) -> Column:
    """Return the salt count per key: 1, or for a hot key the partitions it would fill, rounded up to a power of two.

    There are always fewer hot keys than shuffle partitions, which bounds the data collected to the driver.
    """
    num_partitions = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with cached(fact_df.groupBy(key_hash).count()) as counts_df:
        rows_per_partition = (
            counts_df.agg(F.sum("count")).first()[0] or 0
        ) / num_partitions
        hot_keys = counts_df.filter(col("count") > rows_per_partition).collect()
    keys_by_salt_count: dict[int, list[int]] = {}
    for key, row_count in hot_keys:
        keys_by_salt_count.setdefault(
            2 ** math.ceil(math.log2(row_count / rows_per_partition)), []
        ).append(key)
    return coalesce(
        *(
            when(key_hash.isin(keys), num_salts)
            for num_salts, keys in keys_by_salt_count.items()
        ),
        lit(1)
    )
