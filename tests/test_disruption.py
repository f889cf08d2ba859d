"""Tests for disruption sessions, which accept any late incident, and bursts, which are finalized by a watermark."""

from datetime import timedelta

from tarmac.sources.catalog import load, load_stream
from tarmac.streaming import disruption
from tarmac.streaming.disruption_sql import BURSTS_WITHOUT_LATE_DATA
from tests import live_tables
from tests.live_tables import START, flight, message
from tests.support import add_file, assert_tables_equal, rows_of, run_sql, write_tables
from tests.test_streaming import delete_last_commits


def make_incident(message_id: int, hours: float, **fields) -> dict:
    return message(message_id, hours, **{"dep_delay": "16", **fields})


def at(hours: float):
    return START + timedelta(hours=hours)


def test_late_incident_extends_or_merges_sessions(spark, tmp_path):
    dep_times = {1: 759, 2: 800, 3: 959, 4: 1000, 5: 2400, 6: 875, 7: 1130}
    schedule = [
        flight(flight_id, crs_dep_time=time) for flight_id, time in dep_times.items()
    ] * 2
    folder = write_tables(tmp_path / "data", {"flight_schedule": schedule})
    out = str(tmp_path / "out")
    ignored = [
        make_incident(90, 8.5, dep_delay="15"),
        make_incident(91, 8.5, withdrawn=True),
        make_incident(92, 8.5, day_of_month=1),
    ]
    add_file(
        folder,
        "flight_feed",
        [
            make_incident(1, 0),
            make_incident(2, 8),
            message(3, 9, cancelled=1),
            *ignored,
        ],
    )
    feed = load_stream(spark, folder, "flight_feed")
    table = disruption.disruptions_table(spark, out)
    query = disruption.start_disruptions(
        feed, load(spark, folder, "flight_schedule"), out, every="100 milliseconds"
    )
    columns = [
        "first_message_id",
        "last_message_id",
        "incidents",
        "scheduled_flights",
        "starts_at",
        "ends_at",
    ]
    midnight_session = (1, 1, 1, 1, at(0), at(1))
    adjacent_sessions = [(2, 2, 1, 1, at(8), at(9)), (3, 3, 1, 1, at(9), at(10))]
    try:
        query.processAllAvailable()
        assert rows_of(table.read().select(columns)) == [
            midnight_session,
            *adjacent_sessions,
        ]
        add_file(
            tmp_path / "draft",
            "flight_feed",
            [make_incident(4, 8.5), make_incident(5, 7.5), make_incident(2, 8)],
        )
        (tmp_path / "draft/flight_feed.parquet/part-000.parquet").rename(
            f"{folder}/flight_feed.parquet/late.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(table.read().select(columns)) == [
        midnight_session,
        (5, 3, 4, 3, at(7.5), at(10)),
    ]
    assert rows_of(table.written(1).select("first_message_id", "deleted")) == [
        (2, True),
        (3, True),
        (5, False),
    ]


def test_bursts_emit_once_evict_state_and_count_late_incidents(spark, tmp_path):
    folder = str(tmp_path / "data")
    out = tmp_path / "out"

    def process_batch(messages: list[dict]) -> int:
        """Process the messages and return the number of rows left in the state store."""
        add_file(folder, "flight_feed", messages)
        query = disruption.start_bursts(
            load_stream(spark, folder, "flight_feed"), str(out)
        )
        query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    burst = [make_incident(i, i / 100) for i in range(101)]
    initial_state_rows = process_batch(
        [*burst, *burst, make_incident(200, 2), make_incident(201, 3, origin="XXB")]
    )
    assert disruption.read_bursts(spark, out).count() == 0
    assert (
        process_batch([make_incident(202, 2.5), make_incident(300, 40)])
        <= 3
        < 200
        < initial_state_rows
    )

    delete_last_commits(out)
    add_file(
        folder,
        "flight_feed",
        [
            make_incident(400, 0.5),
            make_incident(401, 10),
            burst[0],
            make_incident(402, 100),
        ],
    )
    assert rows_of(disruption.stream_delay_bursts(spark, folder, out)) == [
        ("XXA", 0, 100, 101, at(0), at(2)),
        ("XXA", 200, 202, 2, at(2), at(3.5)),
        ("XXA", 300, 300, 1, at(40), at(41)),
        ("XXB", 201, 201, 1, at(3), at(4)),
    ]
    ledger = spark.read.parquet(str(out / disruption.BURST_LEDGER))
    assert rows_of(ledger) == [("XXA", 107, 104, 2, 1), ("XXB", 1, 1, 0, 0)]


def test_single_batch_bursts_match_sessions_closed_by_watermark(spark, tmp_path):
    folder = write_tables(tmp_path, live_tables.build_tables(), parts=3)
    expected = run_sql(folder, BURSTS_WITHOUT_LATE_DATA)
    assert expected.num_rows > 50
    assert_tables_equal(disruption.stream_delay_bursts(spark, folder), expected)


def test_empty_feed_has_no_bursts(spark, empty_dir):
    assert disruption.stream_delay_bursts(spark, empty_dir).count() == 0
