"""Batch scoring with the current model in the `model_weights` store. These jobs do no training."""

from pyspark.sql import DataFrame, SparkSession

from tarmac import files
from tarmac.jobs.inputs import load_current_model, load_scored_holdout
from tarmac.models.store import VERSION
from tarmac.plans import schedule
from tarmac.sources.catalog import load
from tarmac.sources.tables import write_table
from tarmac.workspace import resolve_output_folder


def _score_scheduled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    schedule_df = schedule.scheduled_flights(load(spark, data_dir, "flight_schedule"))
    return load_current_model(spark, data_dir).score(schedule_df)


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margin, delay probability and predicted class for each holdout flight."""
    return load_scored_holdout(spark, data_dir).select(
        "flight_id", "label", "margin", "probability", "prediction"
    )


def score_schedule(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a prediction for every scheduled flight that has all four numeric features."""
    predictions = _score_scheduled_flights(spark, data_dir).select(
        "flight_id", VERSION, "probability", "prediction"
    )
    return write_table(
        predictions, files.join(resolve_output_folder(spark, out_dir), "predictions")
    )


def riskiest_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three scheduled departures with the highest delay probability per airport and day."""
    return schedule.get_highest_risk_flights(_score_scheduled_flights(spark, data_dir))
