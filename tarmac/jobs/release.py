"""Orchestration of the prepare, train and evaluate stages. Resumed runs skip stages that are up to date."""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, sha2

from tarmac import __version__, files
from tarmac.jobs import stages
from tarmac.jobs.stages import DEFAULTS, GATE_METRICS, ReleasePaths, Settings
from tarmac.models.features import LABEL
from tarmac.operators.fingerprint import observe_fingerprint, quick_fingerprint
from tarmac.sources.catalog import table_path
from tarmac.sources.journal import Journal
from tarmac.sources.raw import read_carriers, read_flights
from tarmac.sources.tables import read_metrics, read_table
from tarmac.workspace import resolve_output_folder

log = logging.getLogger(__name__)

RAN = "ran"
SKIPPED = "skipped"
STOPPED = "stopped"
NOT_REACHED = "not_reached"


@dataclass(frozen=True)
class Dataset:
    """A stage input or output, with a reader that loads it as a DataFrame for fingerprinting."""

    name: str
    path: str
    read: Callable[[SparkSession, str], DataFrame]


@dataclass(frozen=True)
class Stage:
    name: str
    run: Callable[[], Any]
    inputs: Sequence[Dataset]
    outputs: Sequence[Dataset]
    parameters: Mapping[str, Any]


@dataclass(frozen=True)
class ObservableRun:
    """A stage callable that optionally accepts a session and a `stages.DatasetObserver`.

    `shows` lists the names of the datasets it passes to the observer.
    """

    run: Callable[..., Any]
    shows: Sequence[str]

    def __call__(self) -> Any:
        return self.run()


class StageFailedError(RuntimeError):
    """Raised when a stage fails. `actions` maps each stage in the run to its status."""

    def __init__(self, stage: str, cause: Exception, actions: Mapping[str, str]):
        super().__init__(f"stage {stage} stopped: {cause}")
        self.actions = actions


def build_release_stages(
    spark: SparkSession,
    flights_path: str,
    carriers_path: str,
    paths: ReleasePaths,
    settings: Settings = DEFAULTS,
) -> list[Stage]:
    """Build the prepare, train and evaluate stages with their inputs, outputs and parameters."""

    def select_settings(*names: str) -> dict[str, Any]:
        return {name: getattr(settings, name) for name in names}

    def prepare(
        session: SparkSession = spark,
        observer: stages.DatasetObserver = stages.unwatched,
    ) -> DataFrame:
        return stages.prepare(
            session, flights_path, carriers_path, paths.processed, settings, observer
        )

    raw_inputs = [
        Dataset("flights", flights_path, read_flights),
        Dataset("carriers", carriers_path, read_carriers),
    ]
    processed = Dataset("processed", paths.processed, read_table)
    train_outputs = [
        Dataset("test", paths.test, read_table),
        Dataset("model", paths.model, _read_file_contents),
    ]
    return [
        Stage(
            "prepare",
            ObservableRun(prepare, shows=["flights", "processed"]),
            inputs=raw_inputs,
            outputs=[processed],
            parameters=select_settings("sample_fraction", "seed", "key"),
        ),
        Stage(
            "train",
            partial(
                stages.train,
                spark,
                paths.processed,
                paths.test,
                paths.model,
                paths.model_store,
                settings,
            ),
            inputs=[processed],
            outputs=train_outputs,
            parameters=select_settings("train_share", "seed", "max_iterations", "key"),
        ),
        Stage(
            "evaluate",
            partial(
                stages.evaluate, spark, paths.test, paths.model, paths.metrics, settings
            ),
            inputs=train_outputs,
            outputs=[Dataset("metrics", paths.metrics, _read_file_contents)],
            parameters=select_settings("min_auroc"),
        ),
    ]


def run_stages(
    spark: SparkSession, steps: Sequence[Stage], records_path: str | None = None
) -> dict[str, str]:
    """Run the stages in order, stopping at the first failure, and return each stage's status.

    If `records_path` is set, each completed stage records the library version, its parameters and its
    input and output fingerprints, and is skipped on later runs while all of these are unchanged.
    Fingerprints are content-based, so rewriting an input with the same data does not trigger a rerun, while
    corrupted output is rebuilt. An `ObservableRun` stage has its tables fingerprinted as it reads and writes them.
    """
    actions = {stage.name: NOT_REACHED for stage in steps}
    cache = _FingerprintCache(spark)
    for stage in steps:
        try:
            if records_path is None:
                stage.run()
                actions[stage.name] = RAN
            else:
                actions[stage.name] = _run_or_skip_stage(
                    stage, Journal(spark, files.join(records_path, stage.name)), cache
                )
        except Exception as error:
            raise StageFailedError(
                stage.name, error, actions | {stage.name: STOPPED}
            ) from error
        log.info("%s: %s", stage.name, actions[stage.name])
    return actions


def release(
    spark: SparkSession,
    flights_path: str,
    carriers_path: str,
    folder: str,
    settings: Settings = DEFAULTS,
    resume: bool = False,
) -> dict[str, str]:
    """Run all stages, writing to `folder`, then raise if the stored metrics (new or reused) fail the quality gate."""
    paths = ReleasePaths.within(folder)
    steps = build_release_stages(spark, flights_path, carriers_path, paths, settings)
    actions = run_stages(spark, steps, paths.records if resume else None)
    stages.enforce_gate(spark, paths.metrics)
    return actions


def run_all_stages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run prepare, train and evaluate in order and summarise their outputs, whether or not the quality gate passes."""
    paths = ReleasePaths.within(resolve_output_folder(spark, out_dir))
    run_stages(
        spark,
        build_release_stages(
            spark,
            table_path(data_dir, "flights"),
            table_path(data_dir, "carriers"),
            paths,
        ),
    )
    (metrics,) = read_metrics(spark, paths.metrics, GATE_METRICS).collect()
    return read_table(spark, paths.processed).agg(
        count("*").alias("processed_rows"),
        count_if(col(LABEL) == 1).alias("late_rows"),
        lit(metrics.test_rows).cast("bigint").alias("test_rows"),
        lit(metrics.auroc).cast("double").alias("auroc"),
        lit(metrics.status).alias("status"),
    )


class _FingerprintCache:
    """Cache of dataset fingerprints, each computed once per run unless a stage rewrites the dataset."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._known: dict[str, str] = {}

    def of(self, datasets: Sequence[Dataset]) -> dict[str, str]:
        fingerprint_dfs = [
            quick_fingerprint(dataset.read(self._spark, dataset.path)).select(
                lit(dataset.name), concat_ws(":", "row_count", "digest")
            )
            for dataset in datasets
            if dataset.name not in self._known
        ]
        if fingerprint_dfs:
            self._known.update(reduce(DataFrame.union, fingerprint_dfs).collect())
        return {dataset.name: self._known[dataset.name] for dataset in datasets}

    def still_hold(
        self, datasets: Sequence[Dataset], expected_fingerprints: Mapping[str, str]
    ) -> bool:
        if not all(files.exists(self._spark, dataset.path) for dataset in datasets):
            return False
        try:
            return self.of(datasets) == expected_fingerprints
        except (PySparkException, Py4JJavaError) as error:
            log.warning(
                "earlier output cannot be read and will be made again: %s",
                str(error).splitlines()[0],
            )
            return False

    def forget(self, datasets: Sequence[Dataset]) -> None:
        for dataset in datasets:
            self._known.pop(dataset.name, None)

    def run(self, stage: Stage) -> tuple[dict[str, str], dict[str, str]]:
        """Run the stage and return its input and output fingerprints. Only unobserved datasets need an extra scan."""
        observations: dict[str, Observation] = {}

        def observe_dataset(name: str, df: DataFrame) -> DataFrame:
            if name in self._known:
                return df
            observations[name] = Observation()
            return observe_fingerprint(df, observations[name])

        if isinstance(stage.run, ObservableRun):
            observed_names, run = stage.run.shows, partial(
                stage.run.run, _create_observation_session(self._spark), observe_dataset
            )
        else:
            observed_names, run = (), stage.run
        input_fingerprints = self.of(
            [dataset for dataset in stage.inputs if dataset.name not in observed_names]
        )
        self.forget(stage.outputs)
        run()
        self._known.update(
            {
                name: digest
                for name, obs in observations.items()
                if (digest := _get_observed_fingerprint(obs))
            }
        )
        input_fingerprints |= self.of(
            [dataset for dataset in stage.inputs if dataset.name in observed_names]
        )
        return input_fingerprints, self.of(stage.outputs)


def _create_observation_session(spark: SparkSession) -> SparkSession:
    """Create a separate session with the same configuration for collecting observations.

    In Spark 4.1 a session that has used an `Observation` can no longer score with the MLlib models fitted in it.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Spark rejects changes to static, application-wide configs.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    return session


def _get_observed_fingerprint(observation: Observation) -> str | None:
    """Return the observed fingerprint, or None if no rows were observed.

    Spark may skip scanning a table that is joined to an empty one.
    """
    try:
        metrics = observation.get
    except Py4JJavaError:
        # PySpark cannot convert the empty result of an observation that was dropped from the plan.
        return None
    return (
        f"{metrics['row_count']}:{metrics['digest']}"
        if metrics.get("row_count")
        else None
    )


def _run_or_skip_stage(stage: Stage, journal: Journal, cache: _FingerprintCache) -> str:
    run_config = {"code": __version__, "parameters": dict(stage.parameters)}
    last_run_no = journal.last_number()
    if last_run_no is not None:
        last_run = journal.read(last_run_no)
        if (
            all(
                last_run["conditions"].get(name) == value
                for name, value in run_config.items()
            )
            and last_run["conditions"]["inputs"] == cache.of(stage.inputs)
            and cache.still_hold(stage.outputs, last_run["outputs"])
        ):
            return SKIPPED
    input_fingerprints, output_fingerprints = cache.run(stage)
    journal.add(
        journal.next_number(),
        {
            "conditions": run_config | {"inputs": input_fingerprints},
            "outputs": output_fingerprints,
        },
    )
    return RAN


def _read_file_contents(spark: SparkSession, path: str) -> DataFrame:
    """Return one SHA-256 content hash per file, for directories of small, non-tabular files."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select(sha2("content", 256))
    )
