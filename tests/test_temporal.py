"""Tests for temporal joins against nested-loop references, and for the point-in-time features built on them."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tarmac.jobs.features import build_point_in_time_features
from tarmac.operators.temporal import TrailingWindow, as_of_join, interval_join
from tarmac.workspace import create_local_dataframe
from tests import live_tables
from tests.live_tables import START, flight, message
from tests.support import (
    JOB_SQL,
    assert_tables_equal,
    physical_plan,
    rows_of,
    run_sql,
    write_tables,
)

EPOCH = datetime(1970, 1, 1)
SPAN = timedelta(hours=3)
EVENT_SCHEMA = "number int, key string, time timestamp_ntz"
INTERVAL_SCHEMA = "number int, key string, start timestamp_ntz, end timestamp_ntz"


def generate_timestamped_rows(seed: int, num_rows: int) -> list[tuple]:
    """Generate (id, key, timestamp) rows around the Unix epoch, with many ties and nulls."""
    rng = random.Random(seed)
    timestamps = [
        EPOCH + timedelta(minutes=30 * n, microseconds=offset)
        for n in range(-60, 60)
        for offset in (0, -1)
    ]
    keys = ["hot"] * 12 + ["a", "a", "", None, f"only {seed}"]
    return [
        (row_id, rng.choice(keys), rng.choice([*timestamps, *[None] * 9]))
        for row_id in range(num_rows)
    ]


def has_nested_loop(df) -> bool:
    return any(name in physical_plan(df) for name in ("NestedLoop", "Cartesian"))


@pytest.mark.parametrize("bucket", [timedelta(minutes=20), SPAN])
def test_as_of_join_matches_nested_loop_reference(spark, bucket):
    rows = generate_timestamped_rows(1, 300) * 2
    events = generate_timestamped_rows(2, 400)
    expected = []
    for row_id, key, as_of in rows:
        prior_events = [
            (ts, n)
            for n, event_key, ts in events
            if event_key == key and None not in (key, as_of, ts) and ts < as_of
        ]
        window_values = [n for ts, n in prior_events if as_of - ts <= SPAN]
        expected.append(
            (
                row_id,
                max(prior_events)[1] if prior_events else None,
                sum(window_values) if window_values else None,
            )
        )
    joined_df = as_of_join(
        create_local_dataframe(spark, rows, "id int, key string, at timestamp_ntz"),
        create_local_dataframe(spark, events, EVENT_SCHEMA),
        ["key"],
        "at",
        ["time", "number"],
        TrailingWindow(SPAN, {"total": col("number")}),
        bucket,
    )
    assert rows_of(joined_df.select("id", "latest.number", "total")) == sorted(expected)
    assert not has_nested_loop(joined_df)
    window_nodes = [
        line for line in physical_plan(joined_df).splitlines() if " Window " in line
    ]
    assert window_nodes and all("_bucket" in line for line in window_nodes)


def test_as_of_join_handles_empty_events_and_rejects_misaligned_window(spark):
    left_df, events_df = (
        create_local_dataframe(spark, rows, EVENT_SCHEMA)
        for rows in ([(1, "a", START)], [])
    )
    assert rows_of(as_of_join(left_df, events_df, ["key"], "time", ["time"])) == [
        (1, "a", START, None)
    ]
    with pytest.raises(ValueError, match="whole number of buckets"):
        as_of_join(
            left_df,
            events_df,
            ["key"],
            "time",
            ["time"],
            TrailingWindow(timedelta(minutes=90), {}),
        )


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_interval_join_matches_nested_loop_reference(spark, monkeypatch, may_broadcast):
    if not may_broadcast:
        monkeypatch.setattr("tarmac.operators.lookup.BROADCAST_LIMIT_BYTES", 0)
    rng = random.Random(3)
    points = generate_timestamped_rows(4, 300)
    durations = [
        timedelta(minutes=minutes) for minutes in (-30, 0, 30, 60, 90, 64 * 60, 65 * 60)
    ]
    intervals = [
        (n, key, start, start and start + rng.choice(durations))
        for n, key, start in generate_timestamped_rows(5, 120)
    ]
    intervals += [
        (-1, "a", datetime(1, 1, 1), datetime(9999, 1, 1)),
        (-2, "a", START, None),
        intervals[0],
    ]
    expected = [
        (point_id, interval_id)
        for point_id, key, ts in points
        for interval_id, interval_key, start, end in intervals
        if interval_key == key
        and None not in (key, ts, start, end)
        and start <= ts < end
    ]
    left_df = create_local_dataframe(
        spark, points, "id int, key string, at timestamp_ntz"
    )
    joined_df = interval_join(
        left_df,
        create_local_dataframe(spark, intervals, INTERVAL_SCHEMA),
        ["key"],
        "at",
        "start",
        "end",
    )
    assert rows_of(joined_df.select("id", "number")) == sorted(expected)
    assert not has_nested_loop(joined_df)


def test_point_in_time_features_use_only_messages_sent_before_publication(
    spark, tmp_path
):
    noon = START + timedelta(hours=60)
    schedule = [flight(1, published_at=noon)] * 2 + [
        flight(2, published_at=noon + timedelta(days=9, seconds=0.9))
    ]
    schedule += [
        flight(3, published_at=START),
        flight(4, published_at=noon, origin="xxa"),
        flight(5),
    ]
    feed = [
        message(1, 35.99, dep_delay="1e30"),
        *[message(2, 36, dep_delay=" 10 ")] * 2,
        message(4, 59, dep_delay="30"),
        message(3, 59, dep_delay="5"),
        message(5, 60, dep_delay="99"),
        message(6, 59.5, dep_delay="NA"),
        message(7, 59.5, dep_delay="1", withdrawn=True),
        message(8, 59.5, dep_delay="1", day_of_month=START.day),
    ]
    input_dir = write_tables(
        tmp_path, {"flight_schedule": schedule, "flight_feed": feed}
    )
    assert sorted(
        rows_of(build_point_in_time_features(spark, input_dir, tmp_path / "out"))
    ) == [
        (1, 4, 30.0, 3_600, 3, 15.0),
        (2, 5, 99.0, 9 * 86_400, 0, None),
        *[(flight_id, None, None, None, 0, None) for flight_id in (3, 4, 5)],
    ]
    input_dir = write_tables(tmp_path / "week", live_tables.build_tables(), parts=2)
    expected = run_sql(input_dir, JOB_SQL["build_point_in_time_features"])
    assert_tables_equal(
        build_point_in_time_features(spark, input_dir, tmp_path / "out"), expected
    )
