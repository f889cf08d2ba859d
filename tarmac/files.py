"""Helpers for small metadata files and folder listings, using Spark's configured Hadoop file system."""

import json
import uuid
from collections.abc import Callable, Collection, Iterable
from typing import Any

from pyspark.sql import SparkSession

_PARQUET_MAGIC = b"PAR1"


def join(folder: str, *names: str) -> str:
    """Join path components onto a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the folder's direct children, or return an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def require_safe_to_overwrite(
    spark: SparkSession, path: str, own_names: Collection[str] = ()
) -> None:
    """Raise unless the path is missing, empty or contains only output from a previous complete or partial write.

    Spark's overwrite mode deletes everything at the target path, so a mistyped path would cause data loss.
    """
    if exists(spark, join(path, "_SUCCESS")):
        return
    for name in list_names(spark, path):
        if not (name.startswith(("part-", "_", ".")) or name in own_names):
            raise FileExistsError(
                f"{path} holds {name}, which is not earlier output; it will not be replaced"
            )


def require_disjoint_paths(
    spark: SparkSession, inputs: Iterable[str], outputs: Iterable[str]
) -> None:
    """Raise if overwriting an output path would delete an input or another output."""
    input_uris, output_uris = (
        [join(qualify_path(spark, path), "") for path in paths]
        for paths in (inputs, outputs)
    )
    for index, output in enumerate(output_uris):
        for other in (*input_uris, *output_uris[:index], *output_uris[index + 1 :]):
            if other.startswith(output):
                raise ValueError(f"writing {output} would remove {other}")


def remove_at_exit(spark: SparkSession, path: str) -> Callable[[], None]:
    """Register a folder this application has just created for deletion on exit.

    Returns a callback that deletes it immediately.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)

    def remove_now() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return remove_now


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Check whether the first data file at a path, folder or glob starts with the Parquet magic bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    for match in fs.globStatus(hadoop_path) or []:
        root = match.getPath().toString()
        listing = fs.listFiles(match.getPath(), True)
        while listing.hasNext():
            status = listing.next()
            relative_path = status.getPath().toString().removeprefix(root)
            if status.getLen() == 0 or "/_" in relative_path or "/." in relative_path:
                continue
            stream = fs.open(status.getPath())
            try:
                return [stream.read() for _ in _PARQUET_MAGIC] == list(_PARQUET_MAGIC)
            finally:
                stream.close()
    raise FileNotFoundError(f"no data file at {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(
            spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        )
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, path: str, value: Any) -> None:
    """Create a JSON file atomically by writing a temporary file and renaming it."""
    folder, name = path.rsplit("/", 1)
    temp_path = join(folder, f".{name}.{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(json.dumps(value, indent=2).encode()))
    finally:
        stream.close()
    publish(spark, temp_path, path)


def publish(spark: SparkSession, temp_path: str, path: str) -> None:
    """Atomically rename a completed file to its final path. Never overwrites an existing file."""
    (fs, source), (_, target) = _get_filesystem_and_path(
        spark, temp_path
    ), _get_filesystem_and_path(spark, path)
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"{path} was written by another job")
