"""Cast columns to their target types and drop rows with missing required values."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, when
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    StringType,
)

from tarmac.functions.parsing import is_finite, is_float, lenient_int


def has_float(df: DataFrame, col_name: str) -> Column:
    """Return a condition that is true where a string or numeric column holds a valid float."""
    column = col(col_name)
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, IntegralType):
        return column.isNotNull()
    is_valid = (
        is_float(column)
        if isinstance(data_type, StringType)
        else is_finite(column.try_cast("float"))
    )
    return column.isNotNull() & is_valid


def as_integer(df: DataFrame, col_name: str) -> Column:
    """Truncate the column to a 32-bit integer, returning null where the cast fails."""
    if isinstance(df.schema[col_name].dataType, StringType):
        return lenient_int(col(col_name))
    return col(col_name).try_cast("int")


def cast_numeric_columns(
    df: DataFrame,
    float_cols: Sequence[str] = (),
    int_cols: Sequence[str] = (),
    required: Sequence[str] = (),
) -> DataFrame:
    """Cast the given columns to floats and integers, replacing invalid values with null.

    Rows are dropped only if a `required` column has no value after casting. Required float columns are
    filtered before the cast, so that their strings are validated once rather than in both
    the filter and the projection.
    """
    required_floats = [name for name in float_cols if name in required]
    cast_exprs = {
        name: as_integer(df, name)
        for name in int_cols
        if df.schema[name].dataType != IntegerType()
    }
    for name in float_cols:
        float_value = col(name).try_cast("float")
        cast_exprs[name] = (
            float_value
            if name in required_floats
            else when(has_float(df, name), float_value)
        )
    typed_df = _filter_rows(
        df, [has_float(df, name) for name in required_floats]
    ).withColumns(cast_exprs)
    return drop_incomplete(
        typed_df, [name for name in required if name not in required_floats]
    )


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in a required column.

    Unlike `dropna`, this builds one predicate per column, which Spark can push down through joins and
    into the scan.
    """
    conditions = [col(name).isNotNull() for name in required]
    float_cols = [
        name
        for name in required
        if isinstance(df.schema[name].dataType, FloatType | DoubleType)
    ]
    return _filter_rows(df, conditions + [~isnan(name) for name in float_cols])


def _filter_rows(df: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    return df.filter(reduce(and_, conditions)) if conditions else df
