import base64
import gzip
import hashlib

import pytest

from tarmac.llm.warc import describe_captures, read_warc, write_warc
from tarmac.workspace import create_local_dataframe

SCHEMA = "page_id long, url string, html string, sha1 string"


def record(block: bytes, warc_type: str = "resource") -> bytes:
    return (
        f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("split_bytes", [700, 1 << 24])
def test_round_trip_with_revisits_and_nested_archives(spark, tmp_path, split_bytes):
    nested_warc = (record(b"x" * 300, "response") * 9).decode()
    htmls = [
        nested_warc,
        None,
        "",
        "é😀\r\n\r\n",
        nested_warc,
        "WARC/1.1\r\n",
        "<p>" * 2_000,
        "é😀\r\n\r\n",
    ]
    urls = ["http://example.com/a\r\nX: y", None, "http://example.com/WARC/1.1"]
    rows = [(i, urls[i % 3], html, "clash") for i, html in enumerate(htmls)]
    rows += [rows[0], (None, None, htmls[3], None), (None, None, "alone", None)]
    path = str(tmp_path / "two words")
    write_warc(create_local_dataframe(spark, rows, SCHEMA).repartition(2), path)
    captures = describe_captures(read_warc(spark, path, split_bytes)).collect()
    original_ids = [None, None, 1, None, 0, None, None, 3, None, 3, None]
    expected = [
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            "response" if original_id is None else "revisit",
            original_id,
        )
        for (page_id, _, html, _), original_id in zip(rows, original_ids, strict=True)
    ]
    assert sorted(map(tuple, captures), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("split_bytes", [90, 1 << 24])
def test_nested_gzip_members_are_not_parsed_as_records(spark, tmp_path, split_bytes):
    blocks = [
        b"first",
        gzip.compress(record(b"quoted")) * 5,
        b"",
        bytes(range(256)) * 200,
        b"WARC/1.0\r\n" * 20_000,
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block), len(block) > 999) for block in blocks)
    )
    (tmp_path / "b.warc").write_bytes(record(blocks[-1][:3_000]))
    records = (
        read_warc(spark, str(tmp_path), split_bytes).orderBy("file", "offset").collect()
    )
    assert [row.payload for row in records] == [*blocks, blocks[-1][:3_000]]


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    write_warc(
        create_local_dataframe(spark, [(i, "u", "ab", None) for i in range(2)], SCHEMA),
        str(tmp_path / "a"),
        3,
    )
    assert [row.payload for row in read_warc(spark, str(tmp_path / "a")).collect()] == [
        b"ab",
        b"ab",
    ]


def test_truncated_record_raises_if_strict_and_otherwise_stops_reading(spark, tmp_path):
    # Deliberately corrupt: the second record is truncated, and its block contains a complete record.
    (tmp_path / "cut.warc").write_bytes(
        record(b"\xff\x00") + record(record(b"quoted") * 4)[:-30]
    )
    assert [
        row.payload
        for row in read_warc(spark, str(tmp_path), 64, strict=False).collect()
    ] == [b"\xff\x00"]
    with pytest.raises(Exception, match="no whole WARC record at byte"):
        read_warc(spark, str(tmp_path), 64).collect()


def test_empty_table(spark, tmp_path):
    write_warc(create_local_dataframe(spark, [], SCHEMA), str(tmp_path / "none"))
    assert describe_captures(read_warc(spark, str(tmp_path / "none"))).count() == 0


def test_reads_multi_megabyte_header_in_full(spark, tmp_path):
    rows = [
        (1, "http://example.com/" + "x" * (2 << 20), "first", None),
        (2, "http://example.com/WARC/1.1", "", None),
    ]
    write_warc(
        create_local_dataframe(spark, rows, SCHEMA).coalesce(1), str(tmp_path / "long")
    )
    records = (
        read_warc(spark, str(tmp_path / "long"), split_bytes=1 << 19)
        .orderBy("page_id")
        .collect()
    )
    assert [
        (row.page_id, row.url, row.payload.decode(), None) for row in records
    ] == rows
