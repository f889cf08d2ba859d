"""Readers and writers for Parquet tables, CSV files and JSON metrics."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from tarmac import files

# Escape quotes inside a field by doubling them, as RFC 4180 and spreadsheet tools expect.
_CSV_DIALECT = {"header": True, "escape": '"'}

# Spark trims whitespace on write by default, which would merge codes that differ only in padding.
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Use a null sentinel that never occurs in the data, so quoted empty fields read back as empty
# strings and only unquoted ones as null.
_CSV_READ_BACK_OPTIONS = {"multiLine": True, "lineSep": "\n", "nullValue": "\0null\0"}


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a Parquet table, overwriting existing output, and read it back."""
    _get_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    **options: Any
) -> DataFrame:
    """Read CSV files with a header, regardless of file extension.

    Without a schema, column types are inferred at the cost of an extra pass over the files. With
    `inferSchema=False`, every column is a string. A header that differs from the first file's
    raises an error, since that file's values would be read into the wrong columns.
    """
    read_options = {
        **_CSV_DIALECT,
        "inferSchema": schema is None,
        "enforceSchema": False,
        **options,
    }
    return spark.read.options(**read_options).csv(path, schema=schema)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as CSV files with a header, overwriting existing output, and read it back."""
    _get_overwrite_writer(df, path).options(**_CSV_WRITE_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, df.schema, **_CSV_READ_BACK_OPTIONS)


def write_report(report: DataFrame, path: str, order_by: Sequence[Column]) -> DataFrame:
    """Write an aggregated report as a single sorted CSV file, overwriting the existing report.

    Returns the written rows with their 1-based position as `row_no`. Only the final sort and write
    run in a single task; the upstream aggregation stays parallel.
    """
    stored = write_csv(report.repartition(1).sortWithinPartitions(*order_by), path)
    # A multi-line CSV file is not splittable, so these ids are consecutive from zero.
    return stored.withColumn("row_no", monotonically_increasing_id() + 1)


def write_metrics(metrics: DataFrame, path: str) -> DataFrame:
    """Write a metrics row as JSON, keeping null fields and overwriting existing metrics, and read it back."""
    _get_overwrite_writer(metrics.repartition(1), path).json(
        path, ignoreNullFields=False
    )
    return read_metrics(metrics.sparkSession, path, metrics.schema)


def read_metrics(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def rename_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename the mapped columns that exist in `df`, ignoring case and surrounding whitespace in their names."""
    lowercase_mapping = {old.lower(): new for old, new in column_mapping.items()}
    return df.toDF(
        *[lowercase_mapping.get(name.strip().lower(), name) for name in df.columns]
    )


def _get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    files.require_safe_to_overwrite(df.sparkSession, path)
    return df.write.mode("overwrite")
