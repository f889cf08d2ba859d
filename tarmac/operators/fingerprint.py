"""Table content digests that are independent of row order and partitioning.

Each digest is a sum of row hashes. A sum is order-independent, changes when a duplicate row is added, and is
partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    md5,
    shiftright,
    xxhash64,
)

from tarmac.functions.hashing import hex_to_long, serialize_row

_HEX_DIGITS = 15
_ROW_HASH = "_row_hash"
_PART_BITS = 22


def fingerprint(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row with `row_count` and `digest`, the exact sum of 60 bits of each row's MD5, as a string."""
    row_hash = md5(serialize_row(*[rows[name] for name in columns or rows.columns]))
    return _aggregate_row_hashes(rows, hex_to_long(row_hash, _HEX_DIGITS))


def quick_fingerprint(rows: DataFrame) -> DataFrame:
    """Compute a Spark-specific xxhash64 fingerprint, which is several times faster than `fingerprint`."""
    return _with_quick_hash(rows).agg(*_quick_fingerprint_aggs())


def observe_fingerprint(rows: DataFrame, observation: Observation) -> DataFrame:
    """Return the rows unchanged. `observation` receives the `quick_fingerprint` of the rows the first action reads."""
    return (
        _with_quick_hash(rows)
        .observe(observation, *_quick_fingerprint_aggs())
        .drop(_ROW_HASH)
    )


def group_fingerprints(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the `row_count` and `digest` of each group's values.

    The digest has 120 bits, enough to compare all groups pairwise without hash collisions.
    """
    hashed_df = rows.select(
        *group_cols, md5(serialize_row(col(value_col))).alias("_hash")
    )
    hash_sums = [
        _exact_sum(hex_to_long(col("_hash"), _HEX_DIGITS, start))
        for start in (1, 1 + _HEX_DIGITS)
    ]
    digest = concat_ws("/", *[hash_sum.cast("string") for hash_sum in hash_sums])
    return hashed_df.groupBy(*group_cols).agg(
        count("*").alias("row_count"), digest.alias("digest")
    )


def _with_quick_hash(rows: DataFrame) -> DataFrame:
    # Spark's hash skips nulls, so include a null flag for each column.
    hash_inputs = [
        expr for name in rows.columns for expr in (rows[name].isNull(), rows[name])
    ]
    return rows.withColumn(_ROW_HASH, xxhash64(*hash_inputs))


def _quick_fingerprint_aggs() -> tuple[Column, Column]:
    """Return the `row_count` and `digest` aggregate expressions.

    Hashes are summed in three parts because integer addition is faster than decimal. Exact for up to 2^41 rows.
    """
    base = 2**_PART_BITS
    low, middle, high = (shiftright(_ROW_HASH, i * _PART_BITS) for i in range(3))
    parts = low.bitwiseAND(base - 1), middle.bitwiseAND(base - 1), high
    total = sum(
        F.sum(part).cast("decimal(19, 0)") * base**i for i, part in enumerate(parts)
    )
    return count("*").alias("row_count"), coalesce(
        total.cast("string"), lit("0")
    ).alias("digest")


def _aggregate_row_hashes(rows: DataFrame, row_hash: Column) -> DataFrame:
    digest = coalesce(_exact_sum(row_hash).cast("string"), lit("0"))
    return rows.agg(count("*").alias("row_count"), digest.alias("digest"))


def _exact_sum(column: Column) -> Column:
    """Sum as a 38-digit decimal, enough for 10^19 rows. Coalesced because Spark evaluates a nullable input twice."""
    return F.sum(coalesce(column.cast("decimal(28, 0)"), lit(0)))
