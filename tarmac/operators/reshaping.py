"""Reshape columns into rows so that one aggregation covers many columns or parameter values."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, lit, struct


def stack(
    df: DataFrame, id_cols: Sequence[str], projections: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Unpivot each row into one row per projection, with `id_cols` and the columns the projection defines."""
    structs = [
        struct(*[value.alias(name) for name, value in projection.items()])
        for projection in projections
    ]
    return df.select(*id_cols, inline(array(*structs)))


def fill_missing_keys(
    keys: DataFrame, results: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Left join `results` onto `keys`, filling `count_cols` with 0 for keys that had no input."""
    return keys.join(results, keys.columns, "left").fillna(0, list(count_cols))


def replicate_rows(
    df: DataFrame, col_name: str, values: Iterable[Any], data_type: str
) -> DataFrame:
    """Replicate each row once per value, storing the value in a new column of the given type."""
    return df.withColumn(
        col_name, explode(array(*map(lit, values)).cast(f"array<{data_type}>"))
    )
