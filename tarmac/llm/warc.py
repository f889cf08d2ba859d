"""Write pages as WARC 1.1 archives and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Tasks
therefore only emit links from each candidate record to its successor, and a candidate is accepted
once it is reachable through those links from the start of its file.
"""

import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_replace,
    sequence,
    sha1,
    struct,
    substring,
    translate,
    when,
)

from tarmac.llm.frames import join_on_skewed_key, sanitize_text
from tarmac.workspace import materialise

SPLIT_BYTES = 16 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
RECORD_COLUMNS = (
    "file string, offset long, record_type string, record_id string, refers_to string, url string, "
    "page_id long, payload_digest string, payload binary"
)

_CRLF, _BLANK_LINE = "\r\n", b"\r\n\r\n"
_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
# A header ends at the first line that is neither a field nor a continuation. In a valid record, that line is blank.
_HEADER_END = re.compile(rb"\r\n(?![ \t])[^:\r]*+\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_MAGIC_BYTES = 10
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_INFLATE_BYTES = 1 << 14
_FIRST_READ_BYTES = 1 << 10
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_PAGE_ID = re.compile(r"-?\d{1,19}")
_BATCH_BYTES = 4 << 20
# The base32 alphabets used by Spark's `conv` and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_of_sha1(hex_digest: Column) -> Column:
    """Convert a hex SHA-1 digest to the base32 encoding used by WARC."""
    groups = (
        lpad(conv(substring(hex_digest, 1 + i, 10), 16, 32), 8, "0")
        for i in range(0, 40, 10)
    )
    return translate(concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per (page_id, url, html) row to uncompressed archives in a new directory.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: rows with the smallest page_id
    (nulls last) become response records and the rest become revisit records. Null html is written as an
    empty payload and a null url as `about:blank`. Whitespace and control characters in a url become `%20`.
    Other columns are ignored. `date` is the capture time of every record. Duplicate rows each get a record,
    urls and payloads are never truncated, and empty input produces an archive with no records.
    """
    df = pages.select(
        col("page_id").cast("long"), "url", sanitize_text("html").alias("payload")
    )
    df = df.withColumns({"sha1": sha1("payload"), "size": octet_length("payload")})
    by_digest = df.filter(col("size") >= min_revisit_bytes).groupBy("sha1")
    by_digest = by_digest.agg(
        F.min("page_id").alias("first_id"), count("*").alias("copies")
    )
    originals = materialise(by_digest.filter(col("copies") > 1).drop("copies"))
    join_on_skewed_key(df, originals, "sha1", "left").select(
        _format_record(date)
    ).write.option("lineSep", _CRLF * 2).text(path)


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read WARC records from a file, directory or glob, with the schema `RECORD_COLUMNS`.

    Archives may be uncompressed or use one gzip member per record, as crawlers write them.
    `payload` is the body for HTTP messages and the whole block otherwise; missing headers are null.
    A malformed or truncated record raises an error; with `strict=False`, the file's preceding records
    are returned instead. Empty files are skipped. Tasks read byte ranges through `pyarrow.fs`.
    """
    listing = spark.read.format("binaryFile").load(path).filter(col("length") > 0)
    files = materialise(listing.select(col("path").alias("file"), "length"))
    n_splits = ceil(col("length") / split_bytes)
    max_splits, total_splits = files.agg(F.max(n_splits), F.sum(n_splits)).first()
    splits = files.select(
        "file", explode(sequence(lit(0), n_splits - 1)).alias("split")
    )

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with _Split(row["file"], row["split"] * split_bytes, split_bytes) as split:
                offsets, exit_offsets = split.candidate_links()
            yield pa.record_batch(
                {
                    "file": pa.repeat(row["file"], len(offsets)),
                    "offset": offsets,
                    "next": exit_offsets,
                }
            )

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with _Split(
                row["file"], row["offset"], split_bytes - row["offset"] % split_bytes
            ) as split:
                yield from _batch_records(split.records(strict))

    n_tasks = max(
        1,
        min(total_splits or 0, spark.sparkContext.defaultParallelism),
        (total_splits or 0) // 8,
    )
    links = splits.repartition(n_tasks).mapInArrow(
        find_links, "file string, offset long, next long"
    )
    file_starts = files.select("file", lit(0).cast("long").alias("offset"))
    return (
        _find_split_entry_offsets(file_starts, materialise(links), max_splits or 1)
        .repartition(n_tasks)
        .mapInArrow(read_records, RECORD_COLUMNS)
    )


def describe_captures(records: DataFrame) -> DataFrame:
    """Return page_id, payload_bytes, payload_digest, record_type and refers_to for each response or revisit.

    Size and digest are computed from the actual payload. A revisit inherits both, along with `refers_to`,
    from the response it references; all three are null if that response is missing.
    """
    captures = records.filter(col("record_type").isin("response", "revisit"))
    payload_stats = octet_length("payload").cast("long").alias("size"), sha1(
        "payload"
    ).alias("sha1")
    captures = materialise(
        captures.select(
            "page_id", "record_type", "record_id", "refers_to", *payload_stats
        )
    )
    is_response = col("record_type") == "response"
    responses = captures.filter(is_response).withColumn(
        "source", struct("page_id", "size", "sha1")
    )
    revisits = captures.filter(~is_response)
    originals = responses.groupBy(col("record_id").alias("refers_to")).agg(
        F.min("source").alias("source")
    )
    revisited = materialise(
        originals.join(
            revisits.select("refers_to").distinct(), "refers_to", "left_semi"
        )
    )
    return responses.unionByName(
        join_on_skewed_key(revisits, revisited, "refers_to", "left")
    ).select(
        "page_id",
        col("source.size").alias("payload_bytes"),
        base32_of_sha1(col("source.sha1")).alias("payload_digest"),
        "record_type",
        when(~is_response, col("source.page_id")).alias("refers_to"),
    )


def _record_id(page_id_col: str) -> Column:
    digest = md5(concat_ws(":", col(page_id_col).cast("string"), "sha1"))
    return regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_record(date: str) -> Column:
    """Serialise a row as a WARC record, without the trailing blank line."""

    def format_header(name: str, value: Column | str) -> Column:
        return concat(lit(f"{name}: "), lit(value).cast("string"), lit(_CRLF))

    is_revisit = col("first_id").isNotNull() & ~col("page_id").eqNullSafe(
        col("first_id")
    )
    http_headers = concat(
        lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}"),
        format_header("Content-Length", col("size")),
        lit(_CRLF),
    )
    return concat_ws(
        "",
        lit(f"WARC/1.1{_CRLF}"),
        format_header("WARC-Type", when(is_revisit, "revisit").otherwise("response")),
        format_header("WARC-Record-ID", _record_id("page_id")),
        format_header("WARC-Date", date),
        format_header(
            "WARC-Target-URI",
            coalesce(
                regexp_replace("url", r"[\x00-\x20\x7f]", "%20"), lit("about:blank")
            ),
        ),
        format_header("WARC-Page-ID", col("page_id")),
        format_header(
            "WARC-Payload-Digest", concat(lit("sha1:"), base32_of_sha1(col("sha1")))
        ),
        when(is_revisit, format_header("WARC-Profile", REVISIT_PROFILE)),
        when(is_revisit, format_header("WARC-Refers-To", _record_id("first_id"))),
        format_header("Content-Type", "application/http; msgtype=response"),
        format_header(
            "Content-Length",
            octet_length(http_headers) + when(is_revisit, 0).otherwise(col("size")),
        ),
        lit(_CRLF),
        http_headers,
        when(~is_revisit, col("payload")),
    )


def _find_split_entry_offsets(
    file_starts: DataFrame, links: DataFrame, max_chain_length: int
) -> DataFrame:
    """Return the (file, offset) of the first record in each split that is reachable from the file start.

    Uses pointer jumping: each iteration follows one link from every reachable offset, then doubles the link span.
    """
    targets = links.select("file", col("next").alias("offset"))
    links = links.join(file_starts.union(targets), ["file", "offset"], "left_semi")
    reachable, span = file_starts, 1
    while span < max_chain_length:
        if span > 1:
            two_hop_links = links.join(
                links.toDF("file", "next", "after"), ["file", "next"]
            )
            links = materialise(
                two_hop_links.select("file", "offset", col("after").alias("next"))
            )
        successors = reachable.join(links, ["file", "offset"]).select(
            "file", col("next").alias("offset")
        )
        reachable = materialise(reachable.union(successors))
        span = 2 * span
    return reachable


class _Frame(NamedTuple):
    """A record's header, a lazy reader for its content block, and the offset of the next record."""

    header: bytes
    block: Callable[[], bytes]
    successor: int


def _read_frame_at(read: Callable[[int, int], bytes], offset: int) -> _Frame | None:
    """Read the record at `offset`, or return None if it lacks the magic, header, length or trailing blank line.

    Header size is unbounded: the read size grows until it covers the header or reaches end of file.
    """
    read_size = _FIRST_READ_BYTES
    while (
        not (
            header_end := _HEADER_END.search(buffer := read(offset, offset + read_size))
        )
        and len(buffer) == read_size
    ):
        read_size *= 4
    if not (header_end and header_end[0] == _BLANK_LINE and _MAGIC.match(buffer)):
        return None
    header_length = header_end.start()
    if not (length_match := _CONTENT_LENGTH.search(buffer, 0, header_length + 2)):
        return None
    start = offset + header_length + len(_BLANK_LINE)
    end = start + int(length_match[1])
    successor = end + len(_BLANK_LINE)
    return (
        _Frame(buffer[:header_length], lambda: read(start, end), successor)
        if read(end, successor) == _BLANK_LINE
        else None
    )


class _Split:
    """A buffered byte range of an archive. Records that extend past the buffer are read from the file."""

    def __init__(self, uri: str, start: int, size: int) -> None:
        scheme, _, rest = uri.partition(":")
        if scheme == "file":
            filesystem = fs.LocalFileSystem()
            path = unquote(rest)
        else:
            filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a:", "s3:", 1))
        self.uri = uri
        self.file = filesystem.open_input_file(path)
        self.size = self.file.size()
        self.start, self.stop = start, min(start + size, self.size)
        self.data = self.file.read_at(size + _MAGIC_BYTES - 1, start)
        self.compressed = bool(_GZIP_MAGIC.match(self.file.read_at(_MAGIC_BYTES, 0)))

    def __enter__(self) -> "_Split":
        return self

    def __exit__(self, *_) -> None:
        self.file.close()

    def read(self, start: int, stop: int) -> bytes:
        stop = min(stop, self.size)
        if stop <= self.start + len(self.data):
            return self.data[start - self.start : stop - self.start]
        return self.file.read_at(stop - start, start) if start < stop else b""

    def frame(self, offset: int) -> _Frame | None:
        """Return the complete record at `offset`, or None. In a compressed file, a record is one gzip member."""
        if not self.compressed:
            return _read_frame_at(self.read, offset)
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        parts = []
        position = offset
        while not decompressor.eof and (
            chunk := self.read(position, position + _INFLATE_BYTES)
        ):
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error:
                return None
            position += len(chunk)
        member = b"".join(parts)
        frame = _read_frame_at(lambda start, stop: member[start:stop], 0)
        is_complete = decompressor.eof and frame and frame.successor == len(member)
        return (
            frame._replace(successor=position - len(decompressor.unused_data))
            if is_complete
            else None
        )

    def candidate_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate offsets whose successor chain exits the split, and each chain's exit offset."""
        magic = _GZIP_MAGIC if self.compressed else _MAGIC
        candidates = (self.start + match.start() for match in magic.finditer(self.data))
        links = [
            (offset, frame.successor)
            for offset in candidates
            if offset < self.stop and (frame := self.frame(offset))
        ]
        offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
        next_index = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
        tail_index = np.where(
            offsets[next_index] == successors, next_index, np.arange(len(offsets))
        )
        for _ in range(len(offsets).bit_length()):
            tail_index = tail_index[tail_index]
        exit_offsets = successors[tail_index]
        exits_split = (exit_offsets >= self.stop) & (exit_offsets < self.size)
        return offsets[exits_split], exit_offsets[exits_split]

    def records(self, strict: bool) -> Iterator[tuple]:
        """Yield the records that begin in this split. The split must start on a record boundary."""
        offset = self.start
        while offset < self.stop and (frame := self.frame(offset)):
            yield self.uri, offset, *_parse_record(frame.header, frame.block())
            offset = frame.successor
        if strict and offset < self.stop:
            raise ValueError(f"{self.uri} has no whole WARC record at byte {offset}")


def _parse_record(header: bytes, block: bytes) -> tuple:
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split(_CRLF)
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    page_id = fields.get("warc-page-id", "")
    return (
        *map(
            fields.get,
            ("warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri"),
        ),
        int(page_id) if _PAGE_ID.fullmatch(page_id) else None,
        fields.get("warc-payload-digest"),
        block.partition(_BLANK_LINE)[2] if is_http else block,
    )


def _batch_records(records: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    names, sql_types = zip(*map(str.split, RECORD_COLUMNS.split(",")), strict=True)
    arrow_types = [
        {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[dtype]
        for dtype in sql_types
    ]
    while True:
        rows, batch_bytes = [], 0
        for record in records:
            rows.append(record)
            if (batch_bytes := batch_bytes + len(record[-1])) >= _BATCH_BYTES:
                break
        if not rows:
            return
        yield pa.record_batch(
            list(map(pa.array, zip(*rows, strict=True), arrow_types)), names=names
        )
