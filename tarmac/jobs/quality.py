"""Data quality checks for the raw flight archive and the carrier lookup table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tarmac.jobs.inputs import load_clean
from tarmac.operators.fingerprint import fingerprint
from tarmac.operators.sampling import assign_split
from tarmac.plans import quality
from tarmac.sources.catalog import load


def audit_carrier_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each carrier code in use whether the lookup join drops, duplicates or merges its flights."""
    return quality.audit_lookup(
        load(spark, data_dir, "flights"), load(spark, data_dir, "carriers")
    )


def profile_flight_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null, distinct and unparseable number counts, plus min and max values."""
    return quality.profile_columns(load(spark, data_dir, "flights"))


def find_repeated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate departure records, which inflate reports and leak into test sets."""
    return quality.find_duplicate_departures(load(spark, data_dir, "flights"))


def measure_split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each carrier's test flights that appear in the training set under another ID, which inflates AUROC."""
    return quality.check_split_leakage(
        assign_split(load_clean(spark, data_dir), key="flight_id")
    )


def fingerprint_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute content fingerprints of the flights and carriers tables for change detection."""
    fingerprint_dfs = [
        fingerprint(load(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "row_count", "digest"
        )
        for name in ("flights", "carriers")
    ]
    return reduce(DataFrame.union, fingerprint_dfs)
