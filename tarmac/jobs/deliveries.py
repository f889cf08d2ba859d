"""Jobs that ingest delivered CSV files from the `flight_lines` table, which has one row per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarmac import files
from tarmac.plans import deliveries
from tarmac.sources.catalog import load
from tarmac.sources.tables import write_table
from tarmac.workspace import resolve_output_folder


def audit_flight_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each file's header and line structure, and quarantine malformed lines for repair."""
    lines = deliveries.classify_lines(load(spark, data_dir, "flight_lines"))
    malformed = lines.filter(col("kind") == "malformed").drop("kind")
    write_table(
        malformed,
        files.join(resolve_output_folder(spark, out_dir), "quarantined_lines"),
    )
    return deliveries.file_audit(lines)


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all of its values to detect schema drift."""
    return deliveries.infer_schemas(load(spark, data_dir, "flight_lines"))


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files redelivered under a different name, to avoid loading them twice."""
    return deliveries.find_duplicate_files(load(spark, data_dir, "flight_lines"))


def load_flight_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered records into a typed table. Invalid values and malformed lines do not fail the load."""
    records = deliveries.parse_typed_records(load(spark, data_dir, "flight_lines"))
    return write_table(
        records, files.join(resolve_output_folder(spark, out_dir), "delivered_flights")
    )
