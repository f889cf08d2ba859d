"""Tests for incremental, out-of-order and repeated merges of the feed into stored tables."""

import pytest

from tarmac.jobs import corrections
from tarmac.sources.keyed_table import KeyedTable
from tests import odd_tables
from tests.live_tables import flight, message
from tests.support import (
    JOB_SQL,
    add_file,
    assert_tables_equal,
    max_shuffle_bytes,
    physical_plan,
    rows_of,
    run_sql,
    write_tables,
)

TABLES = odd_tables.build()
RAW_TABLES = {name: TABLES[name] for name in ("flights", "carriers")}


def test_incremental_merge_is_order_independent_and_idempotent(
    spark, odd_dir, tmp_path
):
    for run, batch in enumerate((2, 0, 1, 0)):
        data_dir = write_tables(
            tmp_path / f"run_{run}",
            RAW_TABLES | {"flight_feed": TABLES["flight_feed"][batch::3]},
        )
        merged = corrections.merge_flight_corrections(spark, data_dir, tmp_path / "out")
    assert_tables_equal(merged, run_sql(odd_dir, JOB_SQL["merge_flight_corrections"]))
    archive = KeyedTable(spark, str(tmp_path / "out" / "archive"), ["flight_id"])
    assert archive.written(archive.latest_version()).isEmpty()

    assert "Join" not in physical_plan(archive.read(archive.compact()))
    assert_tables_equal(
        corrections.merge_flight_corrections(spark, data_dir, tmp_path / "out"), merged
    )


def test_refresh_matches_full_rebuild_and_writes_no_rows_without_new_messages(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "data", RAW_TABLES)
    out_dir = tmp_path / "out"
    for messages in (TABLES["flight_feed"][::2], TABLES["flight_feed"][1::2], []):
        add_file(data_dir, "flight_feed", messages)
        expected = run_sql(data_dir, JOB_SQL["refresh_daily_report"])
        assert_tables_equal(
            corrections.refresh_daily_report(spark, data_dir, out_dir), expected
        )
    report = KeyedTable(spark, str(out_dir / "corrected_daily_report"), ["flight_date"])
    assert report.written(report.latest_version()).isEmpty()


def test_refresh_rewrites_only_dates_with_corrected_flights(spark, tmp_path):
    def flight(flight_id: int, day: int, **fields) -> dict:
        schedule_fields = {
            "flight_year": 2020,
            "flight_month": 1,
            "day_of_month": day,
            "crs_dep_time": 900,
        }
        defaults = {
            "unique_carrier": "AA",
            "origin": "XXA",
            "distance": "1",
            "arr_delay": "1",
        }
        return {"flight_id": flight_id, **schedule_fields, **defaults, **fields}

    flights = [flight(1, 1), flight(2, 2), flight(3, 3, arr_delay="1e30"), flight(4, 3)]
    feed = [flight(2, 4, message_id=1), flight(3, 3, arr_delay="2", message_id=2)]
    data_dir = write_tables(
        tmp_path / "data", RAW_TABLES | {"flights": flights, "flight_feed": feed}
    )
    result = corrections.refresh_daily_report(spark, data_dir, tmp_path)
    daily_rows = sorted((row.flight_date.day, *row[2:]) for row in result.collect())
    assert daily_rows == [(1, 1.0, 1, 1), (3, 1.5, 2, 2), (4, 1.0, 1, 0)]
    written = KeyedTable(
        spark, str(tmp_path / "corrected_daily_report"), ["flight_date"]
    ).written(1)
    deleted_by_day = {row.flight_date.day: row.deleted for row in written.collect()}
    assert deleted_by_day == {2: True, 3: False, 4: False}


def test_changed_months_shuffles_full_records_only_for_dates_in_feed(spark, tmp_path):
    archive = [flight(flight_id, day=flight_id % 100) for flight_id in range(5_000)]
    data_dir = write_tables(
        tmp_path,
        {"flights": archive, "flight_feed": [message(1, 0, 0), message(2, 0, 50)]},
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    months = corrections.find_changed_months(session, data_dir)
    assert_tables_equal(months, run_sql(data_dir, JOB_SQL["find_changed_months"]))
    # A full record takes more than 120 bytes.
    assert 0 < max_shuffle_bytes(months) < 60 * len(archive)


@pytest.mark.parametrize("has_feed", [True, False])
def test_changed_months_handles_invalid_dates_null_ids_and_duplicate_ids(
    spark, tmp_path, either_ansi_mode, has_feed
):
    null_date = {"flight_year": None, "flight_month": None}
    invalid_date = {"flight_month": 13}
    archive = [
        flight(1),
        flight(1),
        flight(None),
        flight(2, **null_date),
        flight(3, **invalid_date),
    ]
    archive += [
        flight(4, **invalid_date),
        flight(5, day=10),
        flight(6, day=10),
        flight(7, day=10),
    ]
    feed = [
        message(1, 0, 1),
        message(2, 0, 2, **null_date),
        message(3, 0, 3, **invalid_date),
    ]
    feed += [
        message(4, 0, 4, flight_month=14),
        message(5, 0, 5),
        {"message_id": 6, "flight_id": 6, "withdrawn": True},
    ]
    data_dir = write_tables(
        tmp_path,
        {"flights": archive, "flight_feed": [*feed, *feed, message(7, 0)] * has_feed},
    )
    counts = {
        row[1]: row[2:6]
        for row in rows_of(corrections.find_changed_months(spark, data_dir))
    }
    corrected = {
        3: (3, 3, 0, 0),
        4: (3, 1, 2, 0),
        13: (2, 1, 1, 0),
        14: (0, 1, 0, 1),
        None: (1, 1, 0, 0),
    }
    unchanged = {3: (3, 3, 0, 0), 4: (3, 3, 0, 0), 13: (2, 2, 0, 0), None: (1, 1, 0, 0)}
    assert counts == (corrected if has_feed else unchanged)


def test_correction_impact_writes_bucketed_archive_once_and_never_shuffles_it(
    spark, tmp_path
):
    delays = {1: "15", 2: "16", 3: "NA", 4: "30", 5: "30", 6: "0"}
    archive = [
        flight(flight_id, arr_delay=delay) for flight_id, delay in delays.items()
    ]
    feed = [
        message(1, 1, 1, arr_delay="16"),
        message(2, 1, 2, arr_delay="NA"),
        message(3, 1, 3, arr_delay="NA"),
    ]
    feed += [
        message(4, 1, 4, withdrawn=True),
        message(5, 2, 5, arr_delay="31"),
        message(6, 1, 5),
        message(7, 1, 9),
    ]
    data_dir = write_tables(
        tmp_path / "data", {"flights": archive, "flight_feed": feed}, parts=2
    )
    out_dir = tmp_path / "it's"
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for _ in range(2):
        impact = corrections.measure_correction_impact(session, data_dir, out_dir)
        plan = physical_plan(impact)
        assert (
            "Bucketed: true" in plan
            and plan.count("Exchange hashpartitioning(flight_id") == 1
        )
        assert rows_of(impact) == [("AA", 5, 1, 1, 3, 1, 1)]
        session.sql("DROP DATABASE tarmac CASCADE")
    assert len(list(out_dir.glob("bucketed_archive/*/_SUCCESS"))) == 1

    add_file(data_dir, "flights", [flight(9)])
    assert rows_of(
        corrections.measure_correction_impact(session, data_dir, out_dir)
    ) == [("AA", 6, 1, 2, 3, 1, 1)]
