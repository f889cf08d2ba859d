"""The three stages of the model release pipeline: prepare, train and evaluate.

Stages share no state beyond their input and output paths, so each can run in a separate Spark
session. Rerunning a stage overwrites its output.
"""

from collections.abc import Callable
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tarmac import files
from tarmac.jobs.reports import publish
from tarmac.jobs.training import deduplicate_predictions
from tarmac.models import classifier, store
from tarmac.operators.roc import auroc
from tarmac.operators.sampling import (
    SAMPLE_FRACTION,
    SEED,
    TRAIN_SHARE,
    assign_split,
    assign_stored_split,
    separate_train_test,
)
from tarmac.plans.cleaning import clean_flights, training_sample
from tarmac.plans.evaluation import MIN_AUROC, quality_gate
from tarmac.plans.reports import (
    AIRPORT_REPORT,
    CARRIER_REPORT,
    DAILY_REPORT,
    build_standard_reports,
)
from tarmac.sources.catalog import table_path
from tarmac.sources.raw import read_carriers, read_flights
from tarmac.sources.tables import read_metrics, read_table, write_metrics, write_table
from tarmac.workspace import cached, create_local_dataframe, resolve_output_folder

GATE_METRICS = "model_version bigint, test_rows bigint, auroc double, status string"

# Sidecar file that records the store and version a saved classifier was registered under.
_REGISTRATION = "_registration.json"

_ANALYSIS_METRICS = """clean_rows bigint, report_days bigint, report_carriers bigint,
    report_airports bigint, train_rows bigint, test_rows bigint, auroc double"""

# Callback that takes the name and DataFrame of a table a stage reads or writes in full, and returns the same rows.
DatasetObserver = Callable[[str, DataFrame], DataFrame]


@dataclass(frozen=True)
class Settings:
    sample_fraction: float = SAMPLE_FRACTION
    train_share: float = TRAIN_SHARE
    seed: int = SEED
    max_iterations: int = classifier.MAX_ITERATIONS
    min_auroc: float = MIN_AUROC
    # Key column for hash-based sampling and splitting. If None, rows are sampled and split randomly.
    key: str | None = "flight_id"


DEFAULTS = Settings()


@dataclass(frozen=True)
class ReleasePaths:
    """Output paths for the pipeline stages under a common folder."""

    processed: str
    test: str
    model: str
    model_store: str
    metrics: str
    records: str

    @classmethod
    def within(cls, folder: str) -> "ReleasePaths":
        return cls(*[files.join(folder, field.name) for field in fields(cls)])


class GateFailedError(RuntimeError):
    """Raised when a model fails the quality gate."""


def unwatched(name: str, rows: DataFrame) -> DataFrame:
    return rows


def prepare(
    spark: SparkSession,
    flights_path: str,
    carriers_path: str,
    processed_path: str,
    settings: Settings = DEFAULTS,
    watch: DatasetObserver = unwatched,
) -> DataFrame:
    """Write a labelled sample of the cleaned flights. The inputs may be Parquet tables or CSV files."""
    files.require_disjoint_paths(spark, [flights_path, carriers_path], [processed_path])
    flights = read_flights(spark, flights_path)
    carriers = read_carriers(spark, carriers_path)
    sample_df = training_sample(
        watch("flights", flights),
        carriers,
        settings.sample_fraction,
        settings.seed,
        settings.key,
    )
    return write_table(watch("processed", sample_df), processed_path)


def train(
    spark: SparkSession,
    processed_path: str,
    test_path: str,
    model_path: str,
    store_path: str | None = None,
    settings: Settings = DEFAULTS,
) -> PipelineModel:
    """Hold out a test set, fit and save the classifier, and register the full pipeline if `store_path` is set.

    Raises ValueError if the key column is missing. The new version is not served until it passes `evaluate`.
    """
    files.require_disjoint_paths(
        spark, [processed_path], filter(None, [test_path, model_path, store_path])
    )
    train_df, test_df = separate_train_test(
        _with_split(read_table(spark, processed_path), settings)
    )
    model = classifier.fit_classifier(train_df, maxIter=settings.max_iterations)
    write_table(test_df, test_path)
    classifier.save_model(spark, model, model_path)
    if store_path:
        version = store.register_classifier(spark, model, store_path)
        files.write_json_atomic(
            spark,
            files.join(model_path, _REGISTRATION),
            {"store": str(store_path), "version": version},
        )
    return model


def evaluate(
    spark: SparkSession,
    test_path: str,
    model_path: str,
    metrics_path: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score the test set and write the quality gate result as JSON, whether the model passes or fails.

    `model_path` points to either a saved classifier, which has no version number, or a model store,
    whose current version is used. If `train` registered the classifier, the result is also recorded
    for that version in its store. Call `enforce_gate` afterwards to block a failing release.
    """
    files.require_disjoint_paths(spark, [test_path, model_path], [metrics_path])
    test_df = read_table(spark, test_path)
    if classifier.is_saved_model(spark, model_path):
        version = None
        scored_df = classifier.score(classifier.load_model(spark, model_path), test_df)
    else:
        model = store.current_version(store.read_store(spark, model_path))
        version = model.names[0]
        scored_df = model.score(test_df)
    gate_df = quality_gate(scored_df, settings.min_auroc)
    metrics = write_metrics(
        gate_df.select(lit(version).cast("bigint").alias(store.VERSION), "*"),
        metrics_path,
    )
    if files.exists(spark, registration_path := files.join(model_path, _REGISTRATION)):
        registration = files.read_json(spark, registration_path)
        gate_result = metrics.first()
        store.record_gate(
            spark,
            registration["store"],
            registration["version"],
            gate_result.auroc,
            gate_result.status,
        )
    return metrics


def enforce_gate(spark: SparkSession, metrics_path: str) -> None:
    """Raise GateFailedError unless the stored metrics show that the model passed the quality gate."""
    (metrics,) = read_metrics(spark, metrics_path, GATE_METRICS).collect()
    if metrics.status != store.PASSED:
        raise GateFailedError(
            f"the model failed the gate with AUROC {metrics.auroc} on {metrics.test_rows} test rows"
        )


def analyse(
    spark: SparkSession,
    flights_path: str,
    carriers_path: str,
    reports_path: str,
    model_path: str,
    metrics_path: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the standard reports, then train, save and evaluate a classifier without a quality gate.

    The raw flights are scanned twice, once for all reports and once for the sample. That is cheaper
    than materialising the cleaned data.
    """
    files.require_disjoint_paths(
        spark, [flights_path, carriers_path], [model_path, metrics_path]
    )
    flights = read_flights(spark, flights_path)
    carriers = read_carriers(spark, carriers_path)
    reports = build_standard_reports(clean_flights(flights, carriers))
    for report, df in reports.items():
        publish(report, df, reports_path)

    sample_df = training_sample(
        flights, carriers, settings.sample_fraction, settings.seed, settings.key
    )
    with cached(
        assign_split(sample_df, settings.train_share, settings.seed, settings.key)
    ) as labelled_df:
        train_df, test_df = separate_train_test(labelled_df)
        model = classifier.fit_classifier(train_df, maxIter=settings.max_iterations)
        classifier.save_model(spark, model, model_path)
        ((positive_count, negative_count, test_auroc),) = auroc(
            classifier.score(model, test_df)
        ).collect()
        dfs_to_count = [
            *(
                reports[report]
                for report in (DAILY_REPORT, CARRIER_REPORT, AIRPORT_REPORT)
            ),
            train_df,
        ]
        count_dfs = [
            reports[DAILY_REPORT].agg(F.sum("total_flights")),
            *(df.agg(F.count("*")) for df in dfs_to_count),
        ]
        indexed_dfs = [
            count_df.select(lit(index), "*") for index, count_df in enumerate(count_dfs)
        ]
        row_counts = [
            count for _, count in sorted(reduce(DataFrame.union, indexed_dfs).collect())
        ]
    return write_metrics(
        create_local_dataframe(
            spark,
            [(*row_counts, positive_count + negative_count, test_auroc)],
            _ANALYSIS_METRICS,
        ),
        metrics_path,
    )


def prepare_training_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage 1: write a labelled, reproducible training sample of one tenth of the cleaned flights."""
    paths = ReleasePaths.within(resolve_output_folder(spark, out_dir))
    return prepare(
        spark,
        table_path(data_dir, "flights"),
        table_path(data_dir, "carriers"),
        paths.processed,
    )


def train_delay_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage 2: fit, save and register the classifier, and return each labelled flight's delay probability."""
    paths = ReleasePaths.within(resolve_output_folder(spark, out_dir))
    labelled_path = table_path(data_dir, "labelled_flights")
    model = train(spark, labelled_path, paths.test, paths.model, paths.model_store)
    labelled_df = assign_split(read_table(spark, labelled_path), key="flight_id")
    return deduplicate_predictions(classifier.score(model, labelled_df), "split")


def train_without_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Prepare, train and evaluate without a key column, and return each sampled row with its split and probability."""
    paths = ReleasePaths.within(resolve_output_folder(spark, out_dir))
    settings = Settings(key=None)
    prepare(
        spark,
        table_path(data_dir, "flights"),
        table_path(data_dir, "carriers"),
        paths.processed,
        settings,
    )
    train(spark, paths.processed, paths.test, paths.model, paths.model_store, settings)
    evaluate(spark, paths.test, paths.model, paths.metrics, settings)
    sample_df = _with_split(read_table(spark, paths.processed), settings)
    return classifier.score(
        classifier.load_model(spark, paths.model), sample_df
    ).select(*sample_df.columns, "probability")


def evaluate_stored_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage 3: record the current model's holdout AUROC and whether it passes the quality gate."""
    paths = ReleasePaths.within(resolve_output_folder(spark, out_dir))
    test_path = table_path(data_dir, "holdout_flights")
    store_path = table_path(data_dir, "model_weights")
    return evaluate(spark, test_path, store_path, paths.metrics)


def analyse_flights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the three standard reports, then train and evaluate a classifier, in a single run."""
    folder = resolve_output_folder(spark, out_dir)
    input_paths = table_path(data_dir, "flights"), table_path(data_dir, "carriers")
    return analyse(
        spark,
        *input_paths,
        *[files.join(folder, name) for name in ("reports", "model", "analysis")],
    )


def _with_split(labelled_df: DataFrame, settings: Settings) -> DataFrame:
    if settings.key is not None and settings.key not in labelled_df.columns:
        raise ValueError(
            f"the labelled flights have no column {settings.key}; to split at random, use no key"
        )
    return assign_stored_split(
        labelled_df, settings.train_share, settings.seed, settings.key
    )
