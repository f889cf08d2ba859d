"""Command-line interface. Configure the master, memory and other cluster settings through `spark-submit`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from tarmac import registry
from tarmac.jobs import ingestion, release, serving, stages
from tarmac.jobs.stages import DEFAULTS, GateFailedError, Settings
from tarmac.models import promotion
from tarmac.sources.deliveries import read_delivery_lines
from tarmac.sources.tables import write_table

# Exit codes 1 (unhandled exception) and 2 (argparse usage error) are already in use.
GATE_FAILED_EXIT_CODE = 3

_PATH_HELP = {
    "flights": "raw flights: a Parquet table, or CSV files with a header",
    "carriers": "the carrier lookup: a Parquet table, or CSV files with a header",
    "processed": "the Parquet table of labelled flights",
    "training": "the Parquet table of labelled flights to train on",
    "test": "the Parquet table of test flights",
    "model": "the saved classifier; evaluate also takes a model store",
    "metrics": "where the metrics are written as JSON",
    "reports": "the folder of the CSV reports",
    "folder": "the folder for everything that the stages write",
    "files": "delivered text files: a file, a folder or a glob",
    "table": "the table to write",
    "deliveries": "delivered CSV files, or a Parquet table of their lines",
    "schedule": "the Parquet table of upcoming flights",
    "store": "the model store",
    "predictions": "the Parquet table of predictions",
    "data": "the folder of the input tables",
}

_SETTING_HELP = {
    "sample_fraction": "the share of clean flights to sample",
    "train_share": "the share of the sample to train on",
    "seed": "the seed of the sample and the split",
    "max_iterations": "the most iterations of the solver",
    "min_auroc": "the least AUROC that passes the gate",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code distinguishes a quality gate failure from a runtime error."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tarmac").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except GateFailedError as error:
        print(error, file=sys.stderr)
        return GATE_FAILED_EXIT_CODE
    return 0


def _prepare(arguments: argparse.Namespace) -> None:
    """Write a labelled sample of the clean flights."""
    stages.prepare(
        _get_spark_session(),
        arguments.flights,
        arguments.carriers,
        arguments.processed,
        _settings_from_args(arguments),
    )


def _train(arguments: argparse.Namespace) -> None:
    """Hold out a test set, then fit, save and register the classifier."""
    outputs = arguments.test, arguments.model, arguments.model_store
    stages.train(
        _get_spark_session(),
        arguments.processed,
        *outputs,
        _settings_from_args(arguments),
    )


def _evaluate(arguments: argparse.Namespace) -> None:
    """Record a saved model's AUROC, and fail if it is below the threshold."""
    spark = _get_spark_session()
    stages.evaluate(
        spark,
        arguments.test,
        arguments.model,
        arguments.metrics,
        _settings_from_args(arguments),
    ).show()
    stages.enforce_gate(spark, arguments.metrics)


def _release(arguments: argparse.Namespace) -> None:
    """Run the prepare, train and evaluate stages in order."""
    inputs = arguments.flights, arguments.carriers
    release.release(
        _get_spark_session(),
        *inputs,
        arguments.folder,
        _settings_from_args(arguments),
        arguments.resume,
    )


def _analyse(arguments: argparse.Namespace) -> None:
    """Publish the standard reports, and train and evaluate a classifier without a quality gate."""
    outputs = arguments.reports, arguments.model, arguments.metrics
    stages.analyse(
        _get_spark_session(),
        arguments.flights,
        arguments.carriers,
        *outputs,
        _settings_from_args(arguments),
    ).show()


def _import_lines(arguments: argparse.Namespace) -> None:
    """Import delivered files into a table of numbered lines, as input for the delivery jobs."""
    write_table(
        read_delivery_lines(_get_spark_session(), arguments.files), arguments.table
    )


def _ingest(arguments: argparse.Namespace) -> None:
    """Idempotently ingest clean flights from new files into a table, and show its ingestion ledger."""
    ingestion.ingest(
        _get_spark_session(), arguments.deliveries, arguments.carriers, arguments.table
    ).show(truncate=False)


def _serve(arguments: argparse.Namespace) -> None:
    """Score upcoming flights with the latest model that passed the quality gate."""
    serving.serve(
        _get_spark_session(), arguments.schedule, arguments.store, arguments.predictions
    ).show()


def _retrain(arguments: argparse.Namespace) -> None:
    """Train a candidate, promote it if it passes the gate and beats the serving model, and score upcoming flights."""
    spark = _get_spark_session()
    inputs = (arguments.training, arguments.test, arguments.schedule)
    serving.retrain(
        spark, *inputs, arguments.store, arguments.predictions, arguments.min_auroc
    ).show()
    print(promotion.decisions(spark, arguments.store)[-1])


def _run_job(arguments: argparse.Namespace) -> None:
    """Run a job on a folder of tables, and show or save its result."""
    job = registry.JOBS[arguments.name]
    result = job(
        _get_spark_session(),
        arguments.data,
        *([arguments.out] if registry.writes_output(job) else []),
    )
    (write_table(result, arguments.save) if arguments.save else result).show(
        truncate=40
    )


def _list_jobs(_: argparse.Namespace) -> None:
    """List the available jobs."""
    for module in registry.JOB_MODULES:
        print(f"\n{_docstring_summary(module)}")
        for name, job in registry.discover_jobs(module).items():
            print(f"  {name:<32}{_docstring_summary(job)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tarmac", description="Flight-delay reports and models on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        paths: Sequence[str] = (),
        settings: Sequence[str] = (),
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
        )
        sub.set_defaults(run=handler)
        for path in paths:
            sub.add_argument(
                f"--{path}", required=True, metavar="PATH", help=_PATH_HELP[path]
            )
        for setting in settings:
            default = getattr(DEFAULTS, setting)
            option = f"--{setting.replace('_', '-')}"
            sub.add_argument(
                option,
                type=type(default),
                default=default,
                help=f"{_SETTING_HELP[setting]} ({default})",
            )
        if "seed" in settings:
            no_key_kwargs = {
                "action": "store_const",
                "const": None,
                "default": DEFAULTS.key,
            }
            sub.add_argument(
                "--no-key",
                dest="key",
                **no_key_kwargs,
                help="draw each row at random rather than by its id",
            )
        return sub

    train_settings = ("train_share", "seed", "max_iterations")
    add_command(
        "prepare",
        _prepare,
        ("flights", "carriers", "processed"),
        ("sample_fraction", "seed"),
    )
    train_parser = add_command(
        "train", _train, ("processed", "test", "model"), train_settings
    )
    train_parser.add_argument(
        "--model-store",
        metavar="PATH",
        help="the model store to add the new version to",
    )
    add_command("evaluate", _evaluate, ("test", "model", "metrics"), ("min_auroc",))
    release_parser = add_command(
        "release", _release, ("flights", "carriers", "folder"), tuple(_SETTING_HELP)
    )
    release_parser.add_argument(
        "--resume",
        action="store_true",
        help="record each stage, and skip those still current",
    )
    add_command(
        "analyse",
        _analyse,
        ("flights", "carriers", "reports", "model", "metrics"),
        ("sample_fraction", *train_settings),
    )
    add_command("import-lines", _import_lines, ("files", "table"))
    add_command("ingest", _ingest, ("deliveries", "carriers", "table"))
    add_command("serve", _serve, ("schedule", "store", "predictions"))
    add_command(
        "retrain",
        _retrain,
        ("training", "test", "schedule", "store", "predictions"),
        ("min_auroc",),
    )
    job_parser = add_command("job", _run_job, ("data",))
    job_parser.add_argument(
        "name", choices=registry.JOBS, metavar="name", help="see the command 'list'"
    )
    job_parser.add_argument(
        "--out",
        metavar="PATH",
        help="the folder for what the job stores; a stream resumes from it",
    )
    job_parser.add_argument(
        "--save", metavar="PATH", help="store the result as a Parquet table"
    )
    add_command("list", _list_jobs)
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("tarmac").getOrCreate()


def _settings_from_args(arguments: argparse.Namespace) -> Settings:
    return Settings(
        **{
            field.name: getattr(arguments, field.name, field.default)
            for field in fields(Settings)
        }
    )


def _docstring_summary(obj: object) -> str:
    return " ".join(inspect.getdoc(obj).split("\n\n")[0].split())
