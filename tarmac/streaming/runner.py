"""Helpers for starting streaming queries with exactly-once writes and disk-backed state."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tarmac import files
from tarmac.sources.keyed_table import KeyedTable

_STREAM_SETTINGS = {
    # State is unbounded without a watermark, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge sessions within each partition first, to reduce the rows shuffled for a hot key.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_SALT_BUCKETS = 256


def deduplicate_by_key(
    stream: DataFrame, key: str, event_time: str | None = None
) -> DataFrame:
    """Deduplicate the stream, keeping the first row seen for each non-null key.

    A streaming `dropDuplicates` shuffles every row of a key to the one task that holds its state.
    To avoid skew, rows are first deduplicated within salt buckets derived from their input partition.
    This spreads a hot key over many tasks and passes at most one row per bucket to the final stage.

    `event_time` names a watermarked column whose value is the same across duplicates. If it is given, a
    key's state is evicted once the watermark passes it, and rows behind the watermark are dropped.
    """
    keys = [key, event_time] if event_time else [key]
    salted = stream.filter(col(key).isNotNull()).withColumn(
        "_lane", spark_partition_id() % _SALT_BUCKETS
    )
    return salted.dropDuplicates([*keys, "_lane"]).drop("_lane").dropDuplicates(keys)


def start_append(
    stream: DataFrame, folder: str, name: str, every: str | None = None
) -> StreamingQuery:
    """Append the stream to the Parquet table `name` in the folder."""
    writer = stream.writeStream.format("parquet").option(
        "path", files.join(folder, name)
    )
    return _start_query(
        stream.sparkSession, writer, files.join(folder, "checkpoints", name), every
    )


def start_upsert(
    stream: DataFrame,
    table: KeyedTable,
    every: str | None = None,
    then: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Upsert each batch's changed rows into the table, with the batch id as the version.

    The `then` callback receives that version and updates any downstream outputs. It must be idempotent:
    after a restart it can be called again with the same version, and must skip work it already completed.
    """

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # The batch is already written, but must still be consumed for the streaming state to advance.
            changes.write.format("noop").mode("append").save()
        else:
            table.upsert(changes, batch_id)
        if then:
            then(batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return _start_query(
        stream.sparkSession, writer, files.join(table.path, "_checkpoint"), every
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _apply_default_settings(spark, _STREAM_SETTINGS):
        return writer.option("checkpointLocation", checkpoint).start()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings that are unset in the session, so that a query inherits them at startup."""
    unset = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)
