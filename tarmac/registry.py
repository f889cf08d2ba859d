"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tarmac.jobs import (
    cleaning,
    corrections,
    deliveries,
    estimates,
    evaluation,
    experiments,
    features,
    ingestion,
    quality,
    release,
    reports,
    scoring,
    serving,
    stages,
    training,
)
from tarmac.streaming import (
    alerts,
    archive,
    disruption,
    feed,
    learning,
    notices,
    predictions,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    deliveries,
    ingestion,
    cleaning,
    quality,
    corrections,
    reports,
    estimates,
    features,
    stages,
    release,
    training,
    experiments,
    scoring,
    serving,
    evaluation,
    archive,
    feed,
    disruption,
    predictions,
    alerts,
    notices,
    learning,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the module whose first two parameters are `spark` and `data_dir`."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def writes_output(job: Job) -> bool:
    return "out_dir" in inspect.signature(job).parameters


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
