"""Feature engineering jobs and checks that the training data is representative."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tarmac import files
from tarmac.models.features import FLIGHT_FEATURES, Vocabulary
from tarmac.operators.sampling import assign_split
from tarmac.plans import feature_checks
from tarmac.plans.disruption import delays_as_of_publication
from tarmac.plans.schedule import scheduled_flights
from tarmac.sources.catalog import load
from tarmac.sources.tables import write_table
from tarmac.workspace import resolve_output_folder


def _fit_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    return Vocabulary.learn(load(spark, data_dir, "labelled_flights"), FLIGHT_FEATURES)


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the training carriers and origins by descending frequency, reserving the last index for unseen values."""
    return _fit_vocabulary(spark, data_dir).table()


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each scheduled flight's carrier and origin, returning each vector's active index and size."""
    vocabulary = _fit_vocabulary(spark, data_dir)
    schedule_df = load(spark, data_dir, "flight_schedule")
    categories_df = schedule_df.select(
        "flight_id", col("unique_carrier").alias("carrier_code"), "origin"
    ).distinct()
    return vocabulary.index(categories_df).select(
        "flight_id",
        col("carrier_code_index").alias("carrier_slot"),
        lit(vocabulary.width("carrier_code")).alias("carrier_width"),
        col("origin_index").alias("origin_slot"),
        lit(vocabulary.width("origin")).alias("origin_width"),
    )


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero feature vector entries for each scheduled flight that can be scored."""
    scheduled_df = scheduled_flights(load(spark, data_dir, "flight_schedule"))
    return _fit_vocabulary(spark, data_dir).vector_entries(scheduled_df, "flight_id")


def split_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the deterministic train/test split for class balance and for categories missing from the training set."""
    return feature_checks.check_split_balance(
        assign_split(load(spark, data_dir, "labelled_flights"), key="flight_id")
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training data and the scheduled flights."""
    scheduled_df = scheduled_flights(load(spark, data_dir, "flight_schedule"))
    return feature_checks.compute_feature_drift(
        load(spark, data_dir, "labelled_flights"), scheduled_df
    )


def build_point_in_time_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write origin airport delay features as of each scheduled flight's publication time, excluding later data."""
    features_df = delays_as_of_publication(
        load(spark, data_dir, "flight_schedule"), load(spark, data_dir, "flight_feed")
    )
    return write_table(
        features_df,
        files.join(resolve_output_folder(spark, out_dir), "point_in_time_features"),
    )
