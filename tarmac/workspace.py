"""Storage for intermediate results, in the cluster's shared folder or in executor memory."""

import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarmac import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is accessible to all executors and survives executor loss.

    Local sessions fall back to a temporary directory. On a cluster it must be configured explicitly.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return files.join(shared_folder(spark), "tarmac", f"{prefix}-{uuid.uuid4().hex}")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if set, otherwise a new path in the shared folder."""
    return str(out_dir) if out_dir else new_temp_path(spark, "output")


def materialise(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared folder as Parquet and read it back.

    Unlike a cache, the result survives executor loss and is never recomputed. The files are deleted when the
    enclosing `scratch` block or the application exits.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "intermediate")
    rows.write.parquet(path)
    register_for_cleanup(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


def register_for_cleanup(spark: SparkSession, path: str) -> None:
    """Register a just-written `new_temp_path` for deletion when the `scratch` block or the application exits."""
    cleanup = files.remove_at_exit(spark, path)
    if _get_scratch_stacks():
        _get_scratch_stacks()[-1].callback(cleanup)


@contextmanager
def scratch() -> Iterator[ExitStack]:
    """On exit, delete the intermediate results that the current thread created inside the block.

    Without this, a streaming job that writes intermediates for every batch would fill the shared folder. Call
    `pop_all` on the yielded stack to take ownership of the cleanups registered so far and run them later.
    """
    with ExitStack() as stack:
        _get_scratch_stacks().append(stack)
        try:
            yield stack
        finally:
            _get_scratch_stacks().pop()


def _get_scratch_stacks() -> list[ExitStack]:
    """Return the exit stacks of the current thread's active `scratch` blocks.

    They are stored on the thread because this module's functions may be pickled into tasks with their globals.
    """
    return vars(threading.current_thread()).setdefault("tarmac_scratch_blocks", [])


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for repeated scans inside the block and unpersist it on exit.

    Lineage is preserved, so partitions lost with an executor are recomputed.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from rows on the driver without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows, strict=True)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), schema=to_arrow_schema(struct_type)),
        struct_type,
    )
