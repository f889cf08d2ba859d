"""Small DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from tarmac.operators.lookup import Lookup


def sanitize_text(column: str | Column) -> Column:
    """Convert the column to valid UTF-8 text, replacing nulls with empty strings."""
    text = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def select_id_and_text(
    df: DataFrame, id_col: str, text_col: str, id_name: str = "doc_id"
) -> DataFrame:
    """Select only the id and text, under fixed names, to avoid collisions with an operator's own columns."""
    return df.select(
        col(id_col).cast("long").alias(id_name), sanitize_text(text_col).alias("text")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is within the library's size limit; larger DataFrames use a shuffle join.

    Measuring the size evaluates `df`, so it should be materialised or cheap to compute.
    """
    return broadcast(df) if Lookup.measured(df).small else df


def join_on_skewed_key(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a key that may be heavily skewed in `df`, such as a digest or a duplicate group id.

    `lookup_df` is broadcast if it is small. Otherwise the keys of `df` are counted and hot keys are
    salted. Both sides are therefore read twice, so they should be materialised or cheap to compute.
    """
    return Lookup.measured(lookup_df).attach(df, [key], how)


def exclude_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Anti-join `docs` against the single-column table `ids`, preserving column order."""
    return docs.join(broadcast_if_small(ids.toDF(id_col)), id_col, "left_anti").select(
        docs["*"]
    )


def collect_training_sample(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect up to `max_rows` distinct rows, sampled by hash so the result is independent of partitioning.

    Rows are pre-filtered by hash because a plain top-k would have every task send `max_rows` rows to the driver.
    """
    row_hash = xxhash64(*df.columns)
    modulus = max(1, df.count() // (2 * max_rows))
    return (
        df.filter(pmod(row_hash, lit(modulus)) == 0)
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
        .collect()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
