"""The model store: a Parquet table of weights with a `model_version` column.

The store is append-only. The highest version is the current one, which training builds on; the highest that
has passed its gate is the served one. Each version's full pipeline, if any, and its gate results are stored
alongside the table, in directories that Parquet readers ignore.
"""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tarmac import files
from tarmac.models import classifier
from tarmac.models.features import FLIGHT_FEATURES, Features
from tarmac.models.linear import LinearModels
from tarmac.schemas import TABLES
from tarmac.sources.journal import Journal

VERSION = "model_version"
PASSED, FAILED = "passed", "failed"

_PIPELINES, _GATES = "_pipelines", "_gates"


class UnknownVersionError(LookupError):
    """Raised when the requested version or its pipeline is not in the store."""


def load_all_versions(
    store: DataFrame, features: Features = FLIGHT_FEATURES
) -> LinearModels:
    """Load every model in the store, oldest first."""
    models = LinearModels.from_table(store, VERSION, features)
    if not models.names:
        raise ValueError("the model store is empty")
    return models


def load_version(
    store: DataFrame, version: int | None, features: Features = FLIGHT_FEATURES
) -> LinearModels:
    """Load the weights of one version. Versions added later do not affect the result."""
    models = LinearModels.from_table(
        store.filter(col(VERSION) == version), VERSION, features
    )
    if not models.names:
        raise UnknownVersionError(f"the model store has no version {version}")
    return models


def current_version(
    store: DataFrame, features: Features = FLIGHT_FEATURES
) -> LinearModels:
    """Load the latest model in the store, regardless of its gate status."""
    latest_version = store.agg(F.max(VERSION)).first()[0]
    if latest_version is None:
        raise ValueError("the model store is empty")
    return load_version(store, latest_version, features)


def served_version(spark: SparkSession, path: str) -> int | None:
    """Return the highest version whose latest gate result is a pass, or None if there is none."""
    for version in sorted(
        map(int, files.list_names(spark, files.join(path, _GATES))), reverse=True
    ):
        if (gate_result(spark, path, version) or {}).get("status") == PASSED:
            return version
    return None


def load_served_model(
    spark: SparkSession, path: str, features: Features = FLIGHT_FEATURES
) -> LinearModels | None:
    """Load the weights of the `served_version`, or return None if no version is served."""
    version = served_version(spark, path)
    return (
        None
        if version is None
        else load_version(read_store(spark, path), version, features)
    )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TABLES["model_weights"]).parquet(path)


def highest_version(spark: SparkSession, path: str) -> int | None:
    """Return the highest version number, or None if the store is empty or does not exist yet."""
    if not files.exists(spark, path):
        return None
    return read_store(spark, path).agg(F.max(VERSION)).collect()[0][0]


def seed_store(source_df: DataFrame, path: str) -> None:
    """Initialise a store with the weights of another. Does nothing if the store already contains a model."""
    if highest_version(source_df.sparkSession, path) is None:
        _commit_weights_file(
            source_df.select(VERSION, "feature", "category", "weight"), path, "seed"
        )


def register(
    weights: DataFrame,
    path: str,
    version: int | None = None,
    pipeline: str | None = None,
) -> int:
    """Add a model's weights to the store as its next version, and return that version.

    Pass an explicit `version` to make retries idempotent: an existing version is not added again.
    `pipeline` is the directory of the full pipeline model, relative to the store.
    """
    latest_version = highest_version(weights.sparkSession, path)
    version = (latest_version or 0) + 1 if version is None else version
    if latest_version is None or version > latest_version:
        df = weights.select(
            lit(version).cast("bigint").alias(VERSION), "feature", "category", "weight"
        )
        _commit_weights_file(
            df.withColumn("pipeline", lit(pipeline)) if pipeline else df,
            path,
            f"version-{version}",
        )
    return version


def register_classifier(spark: SparkSession, model: PipelineModel, path: str) -> int:
    """Register a fitted classifier, including its category lists and encoders, as the next version.

    The pipeline is saved to a unique directory that only the version's weights file references, so a crash
    leaves either a complete version or none.
    """
    pipeline_dir = files.join(_PIPELINES, uuid.uuid4().hex)
    classifier.save_model(spark, model, files.join(path, pipeline_dir))
    return register(classifier.weights_table(spark, model), path, pipeline=pipeline_dir)


def load_classifier(spark: SparkSession, path: str, version: int) -> PipelineModel:
    """Load the pipeline registered under the given version."""
    weights_file = files.join(path, f"version-{version}.parquet")
    if not files.exists(spark, weights_file):
        raise UnknownVersionError(
            f"the model store at {path} has no registered version {version}"
        )
    pipeline_dir = spark.read.schema("pipeline string").parquet(weights_file).first()[0]
    if pipeline_dir is None:
        raise UnknownVersionError(
            f"version {version} at {path} was registered as weights only"
        )
    return classifier.load_model(spark, files.join(path, pipeline_dir))


def gate_result(spark: SparkSession, path: str, version: int) -> dict | None:
    """Return the version's latest `auroc` and `status`, or None if its gate has not run."""
    journal = _gate_journal(spark, path, version)
    entry_number = journal.last_number()
    return None if entry_number is None else journal.read(entry_number)


def record_gate(
    spark: SparkSession, path: str, version: int, auroc: float | None, status: str
) -> None:
    """Record a gate result for the version, unless it is identical to the latest one."""
    journal = _gate_journal(spark, path, version)
    result = {"auroc": auroc, "status": status}
    if gate_result(spark, path, version) != result:
        journal.add(journal.next_number(), result)


def _gate_journal(spark: SparkSession, path: str, version: int) -> Journal:
    return Journal(spark, files.join(path, _GATES, str(version)))


def _commit_weights_file(weights: DataFrame, path: str, name: str) -> None:
    """Publish the weights atomically: readers never see a partial write, and two jobs cannot add the same version."""
    spark = weights.sparkSession
    staging_dir = files.join(path, f"_draft-{uuid.uuid4().hex}")
    weights.coalesce(1).write.parquet(staging_dir)
    files.remove_at_exit(spark, staging_dir)
    (part_file,) = [
        filename
        for filename in files.list_names(spark, staging_dir)
        if filename.startswith("part-")
    ]
    files.publish(
        spark, files.join(staging_dir, part_file), files.join(path, f"{name}.parquet")
    )
