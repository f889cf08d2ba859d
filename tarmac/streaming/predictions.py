"""Streams that score the schedule with a stored model and evaluate it against actual outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, struct, when
from pyspark.sql.streaming import StreamingQuery

from tarmac import files
from tarmac.functions.logistic import threshold_label
from tarmac.functions.parsing import is_float
from tarmac.jobs.inputs import load_current_model
from tarmac.models.features import LABEL
from tarmac.models.linear import LinearModels
from tarmac.operators.lookup import Lookup
from tarmac.operators.roc import auroc
from tarmac.plans.corrections import MESSAGE_ORDER
from tarmac.plans.schedule import lateness_outlook, build_schedule_features
from tarmac.schemas import LATE_THRESHOLD_MINUTES
from tarmac.sources.catalog import load_stream
from tarmac.sources.keyed_table import DELETED, KeyedTable
from tarmac.streaming.runner import deduplicate_by_key, start_append, start_upsert
from tarmac.workspace import resolve_output_folder

PREDICTIONS = "live_predictions"
_PREDICTION_COLUMNS = {
    "flight_id": "bigint",
    "origin": "string",
    "flight_date": "date",
    "model_version": "bigint",
    "probability": "double",
    "prediction": "double",
}
_MONTH = ("flight_year", "flight_month")


def outlook_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, files.join(folder, "lateness_outlook"), ["origin", "flight_date"]
    )


def monitor_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, files.join(folder, "model_monitor"), _MONTH)


def start_predictions(
    schedule: DataFrame, model: LinearModels, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append predictions for scheduled flights to a Parquet table, deduplicated by flight id."""
    predictions = model.score(build_schedule_features(schedule)).select(
        *_PREDICTION_COLUMNS
    )
    return start_append(
        deduplicate_by_key(predictions, "flight_id"), folder, PREDICTIONS, every
    )


def start_outlook(
    spark: SparkSession, folder: str, every: str | None = None
) -> StreamingQuery:
    """Stream the table written by `start_predictions`, and maintain the delay forecast per airport and day."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _PREDICTION_COLUMNS.items())
    predictions = spark.readStream.schema(schema).parquet(
        files.join(folder, PREDICTIONS)
    )
    return start_upsert(
        lateness_outlook(predictions), outlook_table(spark, folder), every
    )


def start_model_monitor(
    schedule: DataFrame,
    feed: DataFrame,
    model: LinearModels,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the model's exact AUROC for each scheduled month as outcomes arrive and are corrected.

    Both streams update one state row per flight, which holds its prediction and its latest outcome.
    Unlike a stream-stream join, this retains no superseded messages and lets either side arrive first.
    Matched flights are stored by month, so each batch reads only the affected months.
    """
    spark = schedule.sparkSession
    matched = KeyedTable(
        spark,
        files.join(folder, "matched_flights"),
        ["flight_id"],
        zone=F.hash(*_MONTH),
    )
    monitor = monitor_table(spark, folder)

    def update_monthly_metrics(version: int) -> None:
        if monitor.has(version):
            return
        months = matched.written(version).select(*_MONTH).distinct()
        metrics = auroc(
            Lookup.measured(months).restrict(matched.read(version, near=months)), _MONTH
        ).select(
            *_MONTH,
            (col("positives") + col("negatives")).alias("matched_flights"),
            col("positives").alias("late_flights"),
            "auroc",
        )
        monitor.replace_keys(months, metrics, version)

    return start_upsert(
        _predictions_with_outcomes(schedule, feed, model),
        matched,
        every,
        then=update_monthly_metrics,
    )


def stream_score_schedule(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score flights as they are published, and maintain the expected number of late flights per airport and day."""
    folder = resolve_output_folder(spark, out_dir)
    schedule = load_stream(spark, data_dir, "flight_schedule")
    start_predictions(
        schedule, load_current_model(spark, data_dir), folder
    ).awaitTermination()
    start_outlook(spark, folder).awaitTermination()
    return outlook_table(spark, folder).read()


def stream_model_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match predictions with outcomes as both arrive, and track the current model's AUROC by month."""
    folder = resolve_output_folder(spark, out_dir)
    schedule = load_stream(spark, data_dir, "flight_schedule")
    feed = load_stream(spark, data_dir, "flight_feed")
    start_model_monitor(
        schedule, feed, load_current_model(spark, data_dir), folder
    ).awaitTermination()
    return monitor_table(spark, folder).read()


def _predictions_with_outcomes(
    schedule: DataFrame, feed: DataFrame, model: LinearModels
) -> DataFrame:
    """Return flights that have both a prediction and an outcome.

    A flight is marked as deleted while its latest outcome is withdrawn or has no arrival delay.
    """
    has_arrived = ~col("withdrawn").eqNullSafe(True) & is_float(col("arr_delay"))
    label = when(
        has_arrived,
        threshold_label(col("arr_delay").try_cast("float"), LATE_THRESHOLD_MINUTES),
    )
    scored = struct(*_MONTH, "margin")
    outcome = struct(*MESSAGE_ORDER, label.alias(LABEL))
    predictions = model.score(build_schedule_features(schedule)).select(
        "flight_id", scored.alias("scored")
    )
    outcomes = feed.filter(col("flight_id").isNotNull()).select(
        "flight_id", outcome.alias("outcome")
    )
    return (
        predictions.unionByName(outcomes, allowMissingColumns=True)
        .groupBy("flight_id")
        .agg(
            first("scored", ignorenulls=True).alias("scored"),
            F.max("outcome").alias("outcome"),
        )
        .filter(col("scored").isNotNull() & col("outcome").isNotNull())
        .select("flight_id", "scored.*", f"outcome.{LABEL}")
        .withColumn(DELETED, col(LABEL).isNull())
    )
