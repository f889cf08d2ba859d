"""Loaders for named tables, each stored as a file or folder at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tarmac import files
from tarmac.schemas import TABLES

# Limits the micro-batch size so that a stream processes a backlog in restartable steps.
FILES_PER_BATCH = 1_000


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def load_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, processing existing files first and then new ones as they arrive."""
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The streaming file source requires a folder or a glob, so match a single file with a glob.
        path = files.join(data_dir, f"{{{name}}}.parquet")
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)
