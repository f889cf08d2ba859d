"""Jobs that release models through the quality gate, serve the latest passing version and restore earlier ones."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tarmac import files
from tarmac.models import classifier, promotion, store
from tarmac.models.features import FLIGHT_FEATURES
from tarmac.plans.evaluation import MIN_AUROC, quality_gate
from tarmac.plans.schedule import scheduled_flights
from tarmac.sources.catalog import load, table_path
from tarmac.sources.tables import read_table, write_table
from tarmac.workspace import create_local_dataframe, materialise, resolve_output_folder

_PREDICTION_COLUMNS = "flight_id bigint, model_version bigint, probability double"
_RELEASE_COLUMNS = """model_version bigint, auroc double, status string, served_version bigint,
    scored_flights bigint, expected_late double"""
_RETRAINED_COLUMNS = """incumbent_version bigint, flight_id bigint, incumbent_auroc double, candidate_auroc double,
    served_version bigint, probability double"""


def release_version(
    weights: DataFrame,
    version: int,
    test: DataFrame,
    store_path: str,
    min_auroc: float = MIN_AUROC,
) -> dict:
    """Register the weights under `version`, run the quality gate, and record and return its result.

    A version that fails stays registered. Idempotent: releasing a version again returns its recorded result.
    """
    spark = weights.sparkSession
    store.register(weights, store_path, version)
    if store.gate_result(spark, store_path, version) is None:
        model = store.load_version(store.read_store(spark, store_path), version)
        gate_result = quality_gate(model.score(test), min_auroc).first()
        store.record_gate(
            spark, store_path, version, gate_result.auroc, gate_result.status
        )
    return store.gate_result(spark, store_path, version)


def serve(
    spark: SparkSession, schedule_path: str, store_path: str, predictions_path: str
) -> DataFrame:
    """Score the schedule with the latest passing model and write each flight's probability and the model version.

    Writes an empty table if no version has passed the quality gate.
    """
    files.require_disjoint_paths(spark, [schedule_path, store_path], [predictions_path])
    model = store.load_served_model(spark, store_path)
    predictions = create_local_dataframe(spark, [], _PREDICTION_COLUMNS)
    if model is not None:
        predictions = model.score(
            scheduled_flights(read_table(spark, schedule_path))
        ).select(*predictions.columns)
    return write_table(predictions, predictions_path)


def retrain(
    spark: SparkSession,
    training_path: str,
    test_path: str,
    schedule_path: str,
    store_path: str,
    predictions_path: str,
    min_auroc: float = MIN_AUROC,
) -> DataFrame:
    """Train a candidate, promote it if it meets the promotion criteria, and score the schedule with `serve`.

    Rejected candidates are never registered. `promotion.decisions` lists both AUROCs and the decision for each
    run. An interrupted run is safe to retry: it completes the release without registering a duplicate version.
    """
    files.require_disjoint_paths(
        spark, [training_path, test_path, schedule_path, store_path], [predictions_path]
    )
    test_df = FLIGHT_FEATURES.trainable(read_table(spark, test_path))
    promotion.promote(read_table(spark, training_path), test_df, store_path, min_auroc)
    return serve(spark, schedule_path, store_path, predictions_path)


def retrain_and_serve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain with the oldest and latest stored models as incumbents, and score the schedule with each winner."""
    folder = resolve_output_folder(spark, out_dir)
    weights = load(spark, data_dir, "model_weights")
    input_paths = [
        table_path(data_dir, name)
        for name in ("labelled_flights", "holdout_flights", "flight_schedule")
    ]
    result = create_local_dataframe(spark, [], _RETRAINED_COLUMNS)
    for version in sorted(
        set(weights.agg(F.min(store.VERSION), F.max(store.VERSION)).first()) - {None}
    ):
        store_path, predictions_path = (
            files.join(folder, f"against_{version}", name)
            for name in ("store", "served")
        )
        store.seed_store(weights.filter(col(store.VERSION) == version), store_path)
        predictions = retrain(spark, *input_paths, store_path, predictions_path)
        decision = promotion.decisions(spark, store_path)[0]
        auroc_cols = lit(decision.incumbent_auroc), lit(decision.candidate_auroc)
        result = result.union(
            predictions.select(
                lit(version), "flight_id", *auroc_cols, store.VERSION, "probability"
            )
        )
    return result


def serve_released_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Release the stored versions in order, scoring the schedule with the latest passing version after each release."""
    folder = resolve_output_folder(spark, out_dir)
    store_path = files.join(folder, "released_models")
    predictions_path = files.join(folder, "served_predictions")
    candidates = load(spark, data_dir, "model_weights")
    test_df = load(spark, data_dir, "holdout_flights")
    releases = []
    for (version,) in sorted(candidates.select(store.VERSION).distinct().collect()):
        gate_result = release_version(
            candidates.filter(col(store.VERSION) == version),
            version,
            test_df,
            store_path,
        )
        model = store.load_served_model(spark, store_path)
        served_version = model.names[0] if model else None
        predictions = serve(
            spark, table_path(data_dir, "flight_schedule"), store_path, predictions_path
        )
        flight_count, expected_late = predictions.agg(
            count("*"), F.sum("probability")
        ).first()
        releases.append(
            (
                version,
                gate_result["auroc"],
                gate_result["status"],
                served_version,
                flight_count,
                expected_late or 0.0,
            )
        )
    return create_local_dataframe(spark, releases, _RELEASE_COLUMNS)


def restore_model_version(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and register two models, then reload each by version and reproduce its release-time predictions."""
    store_path = files.join(resolve_output_folder(spark, out_dir), "whole_models")
    labelled_df = load(spark, data_dir, "labelled_flights")
    schedule_df = materialise(
        scheduled_flights(load(spark, data_dir, "flight_schedule"))
    )

    def train_and_register(train_df: DataFrame) -> tuple[int, DataFrame]:
        model = classifier.fit_classifier(train_df)
        scored_df = classifier.score(model, schedule_df).withColumnRenamed(
            "probability", "probability_at_release"
        )
        release_predictions = materialise(
            scored_df.select(*schedule_df.columns, "probability_at_release")
        )
        return store.register_classifier(spark, model, store_path), release_predictions

    releases = [
        train_and_register(labelled_df),
        train_and_register(
            labelled_df.unionByName(load(spark, data_dir, "holdout_flights"))
        ),
    ]
    return reduce(
        DataFrame.union,
        [
            _score_with_stored_version(store_path, version, df)
            for version, df in releases
        ],
    )


def _score_with_stored_version(
    store_path: str, version: int, df: DataFrame
) -> DataFrame:
    model = store.load_classifier(df.sparkSession, store_path, version)
    index_cols = {"carrier_code": "carrier_index", "origin": "origin_index"}
    return classifier.score(model, df, index_cols).select(
        lit(version).cast("bigint").alias(store.VERSION),
        "flight_id",
        *index_cols.values(),
        "probability_at_release",
        "probability",
    )
