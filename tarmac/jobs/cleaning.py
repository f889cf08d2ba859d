"""Jobs that clean the raw flight archive and report on rejected records."""

from pyspark.sql import DataFrame, SparkSession

from tarmac import files
from tarmac.jobs.inputs import load_clean
from tarmac.plans import cleaning
from tarmac.plans.figures import is_cancelled
from tarmac.sources.catalog import load
from tarmac.sources.tables import write_table
from tarmac.workspace import resolve_output_folder


def type_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's date and numeric fields, setting invalid values to null and keeping all rows."""
    typed = cleaning.cast_flight_fields(load(spark, data_dir, "flights"))
    return typed.select(
        "flight_id",
        "flight_date",
        "crs_dep_time",
        "distance",
        "dep_delay",
        "arr_delay",
        "cancelled",
    )


def enrich_with_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the carrier code and name from the lookup table, keeping unmatched flights."""
    enriched = cleaning.with_carriers(
        load(spark, data_dir, "flights"), load(spark, data_dir, "carriers")
    )
    return enriched.select(
        "flight_id", "unique_carrier", "origin", "carrier_code", "carrier_name"
    )


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined, typed and complete flights used by all reports and models."""
    return load_clean(spark, data_dir).select(
        "flight_id",
        "flight_date",
        "flight_month",
        "day_of_month",
        "crs_dep_time",
        "carrier_code",
        "carrier_name",
        "origin",
        "distance",
        "dep_delay",
        "arr_delay",
        "cancelled",
    )


def quarantine_incomplete_flights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write rejected records and their rejection reasons to a quarantine table for repair."""
    rejected = cleaning.rejected_flights(
        load(spark, data_dir, "flights"), load(spark, data_dir, "carriers")
    )
    quarantined = write_table(
        rejected,
        files.join(resolve_output_folder(spark, out_dir), "quarantined_flights"),
    )
    return quarantined.select(
        "flight_id", "reasons", is_cancelled().alias("was_cancelled")
    )


def cleaning_loss_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejection rates and reasons by month to help detect bad deliveries."""
    return cleaning.monthly_rejections(
        load(spark, data_dir, "flights"), load(spark, data_dir, "carriers")
    )
