"""Loaders for derived inputs shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.models.linear import LinearModels
from tarmac.models.store import current_version
from tarmac.plans.cleaning import clean_flights
from tarmac.sources.catalog import load


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the flight archive, keeping all columns."""
    return clean_flights(
        load(spark, data_dir, "flights"), load(spark, data_dir, "carriers")
    )


def load_current_model(spark: SparkSession, data_dir: str) -> LinearModels:
    return current_version(load(spark, data_dir, "model_weights"))


def load_scored_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the holdout set and score it with the current model, keeping all columns."""
    return load_current_model(spark, data_dir).score(
        load(spark, data_dir, "holdout_flights")
    )
