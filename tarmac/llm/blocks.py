"""Joins between the corpus and a table of its own keys, without shuffling one row per token.

The corpus is split into blocks of several megabytes, each stored once in a table bucketed by block. Each block
deduplicates its keys and sends one packed request per hash bucket. Responses preserve the key order and are
joined back to the block, so the block data itself is not shuffled again.

A block sends requests to at most `FAN_OUT` buckets. With more blocks than that, intermediate combiners form an
aggregation tree: each takes one bucket's requests from a group of blocks, merges duplicate keys, and forwards
them to finer buckets. Regardless of corpus size or key skew, a reducer therefore has at most about `FAN_OUT`
senders and holds about one block's worth of keys, and the message count per level is linear in the block count.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tarmac.llm import arrays
from tarmac.llm.frames import get_shuffle_partitions
from tarmac.workspace import new_temp_path, register_for_cleanup, materialise

BLOCK_BYTES = 16 << 20
FAN_OUT = 256
COUNT_REQUESTS = "block long, bucket int, keys binary, counts binary"

# Per-row overhead counted towards the block size, so that a block of empty texts is still bounded.
_ROW_BYTES = 256
_ROWS_PER_BATCH = 512
_RECEIVERS_PER_TASK = 4


def pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress a flat array, which works well for small or sorted numbers."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return values.dtype.char.encode() + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    dtype = np.dtype(chr(packed[0]))
    planes = np.frombuffer(
        zstandard.decompress(memoryview(packed)[1:]), np.uint8
    ).reshape(dtype.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def unpack_all(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [unpack(packed) for packed in column.to_pylist()]


class Block:
    """A single stored block. Indexing by column name returns the unpacked array."""

    def __init__(self, row: pa.Table | pa.RecordBatch) -> None:
        self.row = row
        self.number = row["block"][0].as_py()

    def __getitem__(self, name: str) -> np.ndarray:
        return unpack(self.row[name][0].as_py())

    @property
    def doc_ids(self) -> pa.Array:
        return self.row["doc_ids"][0].values


class RequestProtocol(NamedTuple):
    """Callbacks for one request type. Each takes the requests received by one reducer as its first argument.

    `resolve` builds the responses at the last level, with the schema given by `answer_columns`. Combiners use the
    other two, which also take the next level's bucket count: `forward` sends requests for the distinct keys, with
    the combiner's group id as sender, and `hand_down` maps the next level's responses back to the original requests.
    """

    answer_columns: str
    resolve: Callable[[pa.Table], pa.Table]
    forward: Callable[[pa.Table, int, int], pa.Table]
    hand_down: Callable[[pa.Table, int, pa.Table], pa.Table]


@dataclass(frozen=True)
class BlockTable:
    """Stored blocks: `block`, `doc_ids` and packed arrays. Each of the `levels` fans out to `n_buckets`."""

    frame: DataFrame
    n_buckets: int
    levels: int

    def each(
        self, columns: list[str], func: Callable[[Block], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to the selected columns of each block and return the resulting rows."""

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    yield from _split_into_small_batches(
                        func(Block(batch.slice(i, 1)))
                    ).to_batches()

        return self.frame.select("block", *columns).mapInArrow(apply, schema)

    def answered(
        self,
        columns: list[str],
        responses: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
        order: str = "bucket",
    ) -> DataFrame:
        """Like `each`, but also pass `func` the block's responses, sorted by the column named in `order`."""

        def apply(row: pa.Table, block_responses: pa.Table) -> pa.Table:
            return _split_into_small_batches(
                func(Block(row), block_responses.sort_by(order))
            )

        grouped_blocks = self.frame.select("block", *columns).groupBy("block")
        return grouped_blocks.cogroup(responses.groupBy("block")).applyInArrow(
            apply, schema
        )

    def exchange(
        self, requests_df: DataFrame, protocol: RequestProtocol, level: int = 1
    ) -> DataFrame:
        """Return one response per request built by `messages`, keyed by the same block and bucket."""
        n_reducers = self.n_buckets**self.levels
        next_n_buckets = self.n_buckets ** (level + 1)
        n_partitions = min(
            n_reducers,
            max(
                get_shuffle_partitions(requests_df.sparkSession),
                n_reducers // _RECEIVERS_PER_TASK,
            ),
        )
        schema = f"block long, bucket int, {protocol.answer_columns}"
        if level == self.levels:
            return (
                requests_df.repartitionById(n_partitions, "bucket")
                .groupBy("bucket")
                .applyInArrow(protocol.resolve, schema)
            )

        def forward_requests(requests: pa.Table) -> pa.Table:
            return protocol.forward(
                requests.sort_by("block"), next_n_buckets, requests["team"][0].as_py()
            )

        def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            return protocol.hand_down(
                requests.sort_by("block"), next_n_buckets, responses.sort_by("bucket")
            )

        group_id = pmod(xxhash64("block"), lit(self.n_buckets ** (self.levels - level)))
        combiners = (
            materialise(requests_df)
            .withColumn("team", group_id)
            .repartition(n_partitions, "team", "bucket")
        )
        combiners = combiners.groupBy("team", "bucket")
        responses_df = self.exchange(
            combiners.applyInArrow(forward_requests, requests_df.schema),
            protocol,
            level + 1,
        )
        responses_df = responses_df.withColumn(
            "coarser", expr(f"int(bucket div {self.n_buckets})")
        )
        return combiners.cogroup(responses_df.groupBy("block", "coarser")).applyInArrow(
            route_responses, schema
        )

    def total_counts(self, requests_df: DataFrame) -> DataFrame:
        """Respond to requests from `build_count_requests` with each key's `totals` across all blocks."""
        protocol = RequestProtocol(
            "totals binary",
            lambda requests: _build_count_responses(requests, None),
            lambda requests, n_buckets, sender_id: build_count_requests(
                sender_id, *_add_up(requests)[:2], n_buckets
            ),
            lambda requests, _, responses: _build_count_responses(requests, responses),
        )
        return self.exchange(requests_df, protocol)


def store_blocks(
    docs: DataFrame,
    columns: list[str],
    build_fn: Callable[[pa.RecordBatch], dict[str, np.ndarray]],
    block_bytes: int,
) -> BlockTable:
    """Split (doc_id, text) rows into blocks, and store the named arrays that `build_fn` returns for each.

    The intermediate table is written to shared storage, so downstream stages see the same blocks
    across retries.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, batch in enumerate(
            rebatch_by_size(batches, block_bytes), TaskContext.get().partitionId() << 32
        ):
            block_arrays = build_fn(batch)
            id_columns = {
                "block": [block_id],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, batch.num_rows], batch["doc_id"]
                ),
            }
            block_row = pa.table(
                id_columns | {name: [pack(block_arrays.pop(name))] for name in columns}
            )
            yield from _split_into_small_batches(block_row).to_batches()

    spark = docs.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    schema = ", ".join(
        ["block long", "doc_ids array<long>", *(f"{name} binary" for name in columns)]
    )
    database = f"tarmac_{uuid.uuid4().hex}"
    path = new_temp_path(spark, "blocks")
    writer = (
        docs.mapInArrow(build_blocks, schema)
        .write.format("parquet")
        .option("parquet.enable.dictionary", "false")
    )
    # Bucketing requires a catalog table. Dropping it keeps the files, which the DataFrame has already resolved.
    spark.sql(f"CREATE DATABASE {database}")
    try:
        writer.bucketBy(n_partitions, "block").saveAsTable(
            f"{database}.blocks", path=path
        )
        register_for_cleanup(spark, path)
        blocks_df = spark.table(f"{database}.blocks")
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
    n_reducers = max(blocks_df.count(), min(n_partitions, FAN_OUT))
    levels = max(1, math.ceil(math.log2(n_reducers) / math.log2(FAN_OUT)))
    return BlockTable(blocks_df, math.ceil(n_reducers ** (1 / levels)), levels)


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width buckets, so sorted hashes map to sorted buckets."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(np.int32)


def messages(
    sender_id: int, buckets: np.ndarray, **columns: Callable[[slice], np.ndarray]
) -> pa.Table:
    """Build one request row per bucket, packing each column's values for that bucket. `buckets` must be sorted."""
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    slices = list(map(slice, starts, [*starts[1:], len(buckets)]))
    packed = {
        name: pa.array([pack(getter(s)) for s in slices], pa.binary())
        for name, getter in columns.items()
    }
    routing_keys = {
        "block": np.full(len(slices), sender_id, np.int64),
        "bucket": buckets[starts].astype(np.int32),
    }
    return pa.table(routing_keys | packed)


def build_count_requests(
    sender_id: int, keys: np.ndarray, counts: np.ndarray, n_buckets: int
) -> pa.Table:
    """Build requests for the totals of sorted, distinct hash keys. `counts` has one row of partial counts per key."""
    return messages(
        sender_id,
        assign_buckets(keys, n_buckets),
        keys=keys.__getitem__,
        counts=lambda s: counts[s].ravel(),
    )


def build_responses(requests: pa.Table, **columns: list[np.ndarray]) -> pa.Table:
    """Build a bucket's response rows. Each column supplies one array per request."""
    packed = {
        name: pa.array(list(map(pack, payloads)), pa.binary())
        for name, payloads in columns.items()
    }
    return pa.table({"block": requests["block"], "bucket": requests["bucket"]} | packed)


def concat_responses(responses: pa.Table, column: str) -> np.ndarray:
    """Unpack and concatenate one column of a block's responses, giving the values in request order."""
    return np.concatenate([np.zeros(0, np.uint8), *unpack_all(responses[column])])


def _add_up(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Aggregate count requests into distinct keys, a row of totals per key, and each request's key indices."""
    keys = unpack_all(requests["keys"])
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    counts = concat_responses(requests, "counts").reshape(len(inverse), -1)
    totals = np.stack(
        [np.bincount(inverse, column, len(unique_keys)) for column in counts.T], axis=1
    )
    indices_by_request = np.split(inverse, np.cumsum(list(map(len, keys)))[:-1])
    return (
        unique_keys,
        totals.astype(np.min_scalar_type(int(totals.max()))),
        indices_by_request,
    )


def _build_count_responses(
    requests: pa.Table, next_responses: pa.Table | None
) -> pa.Table:
    _, totals, indices_by_request = _add_up(requests)
    totals = (
        totals
        if next_responses is None
        else concat_responses(next_responses, "totals").reshape(totals.shape)
    )
    return build_responses(
        requests, totals=[totals[indices].ravel() for indices in indices_by_request]
    )


def _split_into_small_batches(table: pa.Table) -> pa.Table:
    """Rebatch the table to avoid a block-sized JVM buffer, and release unused memory from Arrow's pool."""
    pa.default_memory_pool().release_unused()
    return pa.Table.from_batches(table.to_batches(_ROWS_PER_BATCH), table.schema)


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, emitting each batch once its text bytes plus per-row overhead reach `block_bytes`."""
    buffered, remaining_bytes = [], block_bytes
    for batch in batches:
        offsets = arrays.sizes_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < batch.num_rows:
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                batch.num_rows,
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], block_bytes
    if buffered:
        yield pa.concat_batches(buffered)
