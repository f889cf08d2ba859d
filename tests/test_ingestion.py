"""Tests for exactly-once file ingestion, using synthetic files, several of them deliberately malformed."""

import pytest

from tarmac.jobs import ingestion
from tarmac.schemas import CSV_HEADER
from tarmac.sources.catalog import table_path
from tests.support import add_file, rows_of, write_tables
from tests.test_streaming import inject_commit_failure

LATE = '2024,1,2,900,AA,1,N1,"X,A",XXB,100,0, 16 ,0'
ON_TIME = '2024,2,30,900,"BB",1,a"b,c"d,XXA,XXB,1e2,0,15,0'
MALFORMED_LINES = [LATE + ",extra", LATE + '"']
INVALID_LINES = [
    *MALFORMED_LINES,
    LATE.replace("AA", "ZZ"),
    LATE.replace(" 16 ", "NA"),
    ON_TIME.replace("XXA", '""'),
]
FILES = {
    "a.csv": [LATE, CSV_HEADER],
    "b.csv": [CSV_HEADER, LATE],
    "c.csv": [CSV_HEADER, LATE, "", "  ", CSV_HEADER, ON_TIME, LATE, *INVALID_LINES],
    "d.csv": [CSV_HEADER, *INVALID_LINES, LATE, LATE, ON_TIME, "  ", "", CSV_HEADER],
    "e.csv": [CSV_HEADER, LATE, LATE],
    "f.csv": [CSV_HEADER],
}
LEDGER = [
    ("a.csv", "rejected", 0, 0, 0, 0),
    ("b.csv", "loaded", 0, 0, 1, 1),
    ("c.csv", "loaded", 2, 3, 4, 2),
    ("d.csv", "resent", 0, 0, 0, 0),
    ("e.csv", "loaded", 0, 0, 2, 2),
    ("f.csv", "loaded", 0, 0, 0, 0),
]


@pytest.fixture
def folder(tmp_path):
    carriers = [
        {"code": code, "description": name}
        for code, name in [("AA", "Alpha"), ("BB", "Beta"), ("BB", "Bis")]
    ]
    return write_tables(tmp_path / "data", {"carriers": carriers, "flight_lines": []})


def add_flight_lines(folder, file_names):
    lines = [
        (name, line_no, line)
        for name in file_names
        for line_no, line in enumerate(FILES[name], 1)
    ]
    add_file(
        folder,
        "flight_lines",
        [
            {"file_name": name, "line_no": line_no, "line": line}
            for name, line_no, line in lines
        ],
    )


def test_every_line_is_stored_or_accounted_for(spark, folder, tmp_path):
    add_flight_lines(folder, FILES)
    assert rows_of(ingestion.ingest_deliveries(spark, folder, tmp_path)) == LEDGER
    table = str(tmp_path / "ingested")
    reasons = ingestion.read_ingested(spark, table, ingestion.QUARANTINE).select(
        "line_no", "reason"
    )
    assert rows_of(reasons) == [
        (8, "malformed"),
        (9, "malformed"),
        (10, "carrier"),
        (11, "arr_delay"),
        (12, "origin"),
    ]
    stored_row = (
        ingestion.read_ingested(spark, table).filter("file_name = 'b.csv'").first()
    )
    assert (str(stored_row.flight_date), stored_row.carrier_name) == (
        "2024-01-02",
        "Alpha",
    )
    assert (stored_row.origin, stored_row.arr_delay) == ("X,A", 16)


def test_incremental_ingestion_is_idempotent_after_commit_failure(
    spark, folder, tmp_path, monkeypatch
):
    assert rows_of(ingestion.ingest_deliveries(spark, folder, tmp_path)) == []
    add_flight_lines(folder, list(FILES)[:3])
    assert rows_of(ingestion.ingest_deliveries(spark, folder, tmp_path)) == LEDGER[:3]
    add_flight_lines(folder, list(FILES)[3:])
    inject_commit_failure(monkeypatch, "_runs", 2)
    with pytest.raises(OSError, match="stopped"):
        ingestion.ingest_deliveries(spark, folder, tmp_path)
    for _ in range(2):
        assert rows_of(ingestion.ingest_deliveries(spark, folder, tmp_path)) == LEDGER
    assert ingestion.read_ingested(spark, str(tmp_path / "ingested")).count() == 7


def test_text_files_are_read_directly(spark, folder, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name, lines in FILES.items():
        (tmp_path / "inbox" / name).write_text("\n".join(lines) + "\n")
    ledger = ingestion.ingest(
        spark,
        str(tmp_path / "inbox"),
        table_path(folder, "carriers"),
        str(tmp_path / "table"),
    )
    assert [
        (name.rsplit("/", 1)[1], *rest) for name, *rest in rows_of(ledger)
    ] == LEDGER
