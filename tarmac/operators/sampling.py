"""Seeded samples and train/test splits.

Without a key, the selected rows depend on the input partitioning. With a key, selection depends only
on a hash of the key: results are independent of partitioning, duplicates stay together, and a larger
sample is a superset of every smaller one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, rand, when, xxhash64

from tarmac.functions.hashing import BUCKETS, hash_bucket

SEED = 42
SAMPLE_FRACTION = 0.1
TRAIN_SHARE = 0.8


def sample_bucket(key: str, seed: int = SEED) -> Column:
    """Return the row's hash bucket. A keyed sample includes the row if its bucket is below the sample's bound."""
    return hash_bucket(col(key), "sample", seed)


def fold_number(key: str, num_folds: int, seed: int = SEED) -> Column:
    """Return the row's 0-based cross-validation fold."""
    return (hash_bucket(col(key), "fold", seed) % num_folds).cast("int")


def sample_rows(
    df: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
    key: str | None = None,
) -> DataFrame:
    """Sample each row with probability `fraction`, without replacement."""
    bound = _bucket_bound(fraction)
    if key is None:
        return df.sample(fraction=float(fraction), seed=seed)
    return df.filter(sample_bucket(key, seed) < bound)


def assign_split(
    df: DataFrame,
    train_fraction: float = TRAIN_SHARE,
    seed: int = SEED,
    key: str | None = None,
) -> DataFrame:
    """Add a `split` column: 'train' with probability `train_fraction`, otherwise 'test'. Not stratified."""
    bound = _bucket_bound(train_fraction)
    is_train = (
        rand(seed) < train_fraction
        if key is None
        else hash_bucket(col(key), "split", seed) < bound
    )
    return df.withColumn("split", when(is_train, "train").otherwise("test"))


def split_rows(
    df: DataFrame,
    train_fraction: float = TRAIN_SHARE,
    seed: int = SEED,
    key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split the input into disjoint training and test sets that together cover every row."""
    if key is None:
        # The two sets are evaluated separately; randomSplit makes row order deterministic to keep them consistent.
        train, test = df.randomSplit(
            [float(train_fraction), 1.0 - train_fraction], seed
        )
        return train, test
    return separate_train_test(assign_split(df, train_fraction, seed, key))


def assign_stored_split(
    table: DataFrame,
    train_fraction: float = TRAIN_SHARE,
    seed: int = SEED,
    key: str | None = None,
) -> DataFrame:
    """Apply `assign_split` to a table read directly from Parquet, producing the same split on every read.

    Without a key, the row's position in its file serves as a surrogate key. Duplicate rows are therefore
    assigned independently, and the split does not depend on how files are distributed across tasks.
    """
    if key is not None:
        return assign_split(table, train_fraction, seed, key)
    surrogate_key = xxhash64(
        "_metadata.file_size", "_metadata.row_index", *table.columns
    )
    return assign_split(
        table.withColumn("_place", surrogate_key), train_fraction, seed, "_place"
    ).drop("_place")


def separate_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets of a DataFrame that has a `split` column."""
    train, test = (
        df.filter(col("split") == split).drop("split") for split in ("train", "test")
    )
    return train, test


def _bucket_bound(fraction: float) -> int:
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"a share of the rows must lie between 0 and 1, not {fraction}"
        )
    return round(fraction * BUCKETS)
