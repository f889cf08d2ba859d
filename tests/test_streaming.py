"""Tests that streaming jobs match the batch result after failures, restarts and batch replays."""

import json
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from tarmac.jobs.common_sql import LATEST_MESSAGES, typed_flights_sql
from tarmac.models import store
from tarmac.registry import JOBS
from tarmac.sources.catalog import load, load_stream
from tarmac.sources.journal import Journal
from tarmac.streaming import feed, learning
from tests import brute_force, live_tables, odd_tables
from tests.support import (
    JOB_SQL,
    add_file,
    assert_tables_equal,
    rows_of,
    run_sql,
    write_tables,
)

TABLES = odd_tables.build()
STATIC_TABLES = {name: TABLES[name] for name in ("carriers", "model_weights")}
STREAMED_TABLES = ("flights", "flight_lines", "flight_schedule", "flight_feed")
STREAMING_JOBS = [name for name in JOB_SQL if name.startswith("stream_")]


def add_input_batch(input_dir: str, batch_index: int, num_batches: int) -> None:
    for name in STREAMED_TABLES:
        add_file(input_dir, name, TABLES[name][batch_index::num_batches])


def delete_last_commits(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between writing and committing a batch."""
    for commits_dir in output_dir.rglob("commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in commits_dir.iterdir():
            if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
                path.unlink()


def inject_commit_failure(
    monkeypatch, dir_name: str, failing_entry_number: int
) -> None:
    """Make the given journal commit fail once, after its rows have been written."""
    original_add = Journal.add

    def fail_once(journal, entry_number, entry):
        if entry_number == failing_entry_number and f"/{dir_name}" in journal.folder:
            monkeypatch.setattr(Journal, "add", original_add)
            raise OSError("stopped for the test")
        original_add(journal, entry_number, entry)

    monkeypatch.setattr(Journal, "add", fail_once)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_batch_result_after_each_input_and_replay(spark, tmp_path, name):
    input_dir = write_tables(tmp_path / "data", STATIC_TABLES)
    output_dir = tmp_path / "out"
    for batch_index in range(3):
        add_input_batch(input_dir, batch_index, 3)
        assert_tables_equal(
            JOBS[name](spark, input_dir, output_dir), run_sql(input_dir, JOB_SQL[name])
        )
        delete_last_commits(output_dir)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_current_flights", "current_flights"),
        ("stream_carrier_scorecard", "scorecard_tally"),
        ("stream_carrier_scorecard", "live_scorecard"),
        ("stream_model_monitor", "model_monitor"),
    ],
)
def test_stream_recovers_from_mid_batch_failure(
    spark, tmp_path, monkeypatch, name, table
):
    input_dir = write_tables(tmp_path / "data", STATIC_TABLES)
    output_dir = tmp_path / "out"
    add_input_batch(input_dir, 0, 2)
    JOBS[name](spark, input_dir, output_dir)
    add_input_batch(input_dir, 1, 2)
    inject_commit_failure(monkeypatch, table, 1)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        JOBS[name](spark, input_dir, output_dir)
    assert_tables_equal(
        JOBS[name](spark, input_dir, output_dir), run_sql(input_dir, JOB_SQL[name])
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_disruption_spells", "disruption_spells"),
        ("stream_overdue_outcomes", "overdue_flights"),
        ("stream_drift_alarms", "drift_days"),
    ],
)
def test_stream_with_out_of_order_data_recovers_from_mid_batch_failure(
    spark, tmp_path, monkeypatch, name, table
):
    week_tables = live_tables.build_tables()
    output_dir = tmp_path / "out"
    input_dir = write_tables(
        tmp_path / "data",
        STATIC_TABLES | {source: rows[::2] for source, rows in week_tables.items()},
    )
    assert_tables_equal(
        JOBS[name](spark, input_dir, output_dir), run_sql(input_dir, JOB_SQL[name])
    )
    write_tables(
        tmp_path / "data", {source: rows[1::2] for source, rows in week_tables.items()}
    )
    inject_commit_failure(monkeypatch, table, 1)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        JOBS[name](spark, input_dir, output_dir)
    expected = run_sql(input_dir, JOB_SQL[name])
    assert expected.num_rows > 50
    assert_tables_equal(JOBS[name](spark, input_dir, output_dir), expected)


def test_running_stream_processes_backlog_in_micro_batches(spark, odd_dir, tmp_path):
    messages = load_stream(spark, odd_dir, "flight_feed", files_per_batch=1)
    carriers = load(spark, odd_dir, "carriers")
    query = feed.start_carrier_scorecard(
        messages, carriers, str(tmp_path), every="100 milliseconds"
    )
    query.processAllAvailable()
    query.stop()
    scorecard = feed.scorecard_table(spark, str(tmp_path))
    assert scorecard.latest_version() == 2
    assert_tables_equal(
        scorecard.read(), run_sql(odd_dir, JOB_SQL["stream_carrier_scorecard"])
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def message(message_id: int, flight_id: int, **overrides) -> dict:
    defaults = {
        "flight_year": 2025,
        "flight_month": 1,
        "day_of_month": 2,
        "crs_dep_time": 900,
        "unique_carrier": "AA",
    }
    defaults |= {"origin": "XXA", "distance": "1", "arr_delay": "5"}
    return {"message_id": message_id, "flight_id": flight_id, **defaults, **overrides}


def test_correction_retracts_extreme_delay_without_precision_loss(spark, tmp_path):
    input_dir = write_tables(tmp_path / "data", STATIC_TABLES)
    output_dir = tmp_path / "out"
    initial_messages = [
        message(1, 1, arr_delay="1e30"),
        message(2, 2),
        message(3, 3, unique_carrier="BB"),
    ]
    add_file(input_dir, "flight_feed", initial_messages)
    feed.stream_carrier_scorecard(spark, input_dir, output_dir)
    add_file(
        input_dir,
        "flight_feed",
        [message(4, 1, arr_delay="6", cancelled=1), message(5, 3, withdrawn=True)],
    )
    assert rows_of(feed.stream_carrier_scorecard(spark, input_dir, output_dir)) == [
        ("Alpha", 2, 5.5, 50.0)
    ]


def test_monitor_drops_month_when_its_last_outcome_is_retracted(spark, tmp_path):
    input_dir = write_tables(tmp_path / "data", STATIC_TABLES | {"flight_schedule": []})
    output_dir = tmp_path / "out"
    add_file(input_dir, "flight_feed", [message(1, 1)])
    assert rows_of(JOBS["stream_model_monitor"](spark, input_dir, output_dir)) == []
    add_file(input_dir, "flight_schedule", [message(0, 1)])
    assert rows_of(JOBS["stream_model_monitor"](spark, input_dir, output_dir)) == [
        (2025, 1, 1, 0, None)
    ]
    add_file(input_dir, "flight_feed", [message(2, 1, arr_delay="NA")])
    assert rows_of(JOBS["stream_model_monitor"](spark, input_dir, output_dir)) == []


def test_online_update_improves_model_on_holdout_set(spark, data_dir, tmp_path):
    old_weights = brute_force.load_latest_weights(data_dir)
    new_weights = learning.stream_update_model(spark, data_dir, tmp_path).toPandas()
    assert {store.served_version(spark, str(tmp_path / "model_store"))} == set(
        new_weights["model_version"]
    )
    assert set(new_weights["model_version"]) == {old_weights["model_version"].max() + 1}
    test_df = brute_force.labelled(data_dir, "holdout_flights")
    old_margins, new_margins = (
        brute_force.compute_margins(test_df, weights)
        for weights in (old_weights, new_weights)
    )
    assert brute_force.log_loss(new_margins, test_df["label"]) < brute_force.log_loss(
        old_margins, test_df["label"]
    )
    assert (
        brute_force.auroc(new_margins, test_df["label"])
        > brute_force.auroc(old_margins, test_df["label"]) - 0.01
    )


def test_online_update_is_exactly_once_despite_failures_and_duplicates(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(tmp_path / "data", STATIC_TABLES)
    baseline_dir = tmp_path / "steady"
    recovery_dir = tmp_path / "stopped"
    add_input_batch(input_dir, 0, 2)
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in [*brute_force.NUMERIC_FEATURES, "arr_delay"]
    )
    count_sql = f"SELECT count(*) FROM {typed_flights_sql(LATEST_MESSAGES)} WHERE NOT withdrawn AND {not_null_filter}"
    ((outcome_count,),) = rows_of(run_sql(input_dir, count_sql))
    for output_dir in (baseline_dir, recovery_dir):
        learning.stream_update_model(spark, input_dir, output_dir)
    assert (
        json.loads((baseline_dir / "model_updates" / f"{0:012d}.json").read_text())[
            "flights"
        ]
        == outcome_count
    )

    add_input_batch(input_dir, 1, 2)
    expected = learning.stream_update_model(spark, input_dir, baseline_dir).toArrow()
    inject_commit_failure(monkeypatch, "model_updates", 1)
    with pytest.raises(StreamingQueryException):
        learning.stream_update_model(spark, input_dir, recovery_dir)
    assert_tables_equal(
        learning.stream_update_model(spark, input_dir, recovery_dir), expected
    )

    delete_last_commits(recovery_dir)
    add_input_batch(input_dir, 0, 1)
    assert_tables_equal(
        learning.stream_update_model(spark, input_dir, recovery_dir), expected
    )
    assert sorted(
        pd.read_parquet(recovery_dir / "model_store")["model_version"].unique()
    ) == [1, 3, 4, 10, 11, 12]


@pytest.mark.parametrize(
    "change",
    [{"arr_delay": "5"}, {"withdrawn": True}],
    ids=["label_flipped", "withdrawn"],
)
def test_later_correction_retracts_flight_contribution_from_model(
    spark, tmp_path, change
):
    initial_tables = STATIC_TABLES | {
        "model_weights": [{"model_version": 1, "feature": "intercept", "weight": 0.0}]
    }
    initial_messages = [
        message(i, i, arr_delay="60" if i % 2 else "5") for i in range(2_000)
    ]
    corrections = [message(2_000 + i, i, **change) for i in range(1, 800, 2)]
    margins = []
    for scenario, batches in {
        "apart": [initial_messages, corrections],
        "together": [initial_messages + corrections],
    }.items():
        input_dir = write_tables(tmp_path / scenario, initial_tables)
        for batch in batches:
            add_file(input_dir, "flight_feed", batch)
            weights = learning.stream_update_model(
                spark, input_dir, tmp_path / scenario / "out"
            ).toPandas()
        flight_df = pd.DataFrame(
            [initial_messages[0] | {"distance": 1.0, "carrier_code": "AA"}]
        )
        margins.append(brute_force.compute_margins(flight_df, weights)[0])
    assert margins[1] < -0.4
    # Earlier rows are kept only as a second-order approximation, so an update this large has a few percent error.
    assert margins[0] == pytest.approx(margins[1], rel=0.05)


def test_small_batch_does_not_read_unaffected_partitions(spark, tmp_path):
    input_dir = write_tables(tmp_path / "data", STATIC_TABLES | {"flight_schedule": []})
    output_dir = tmp_path / "out"
    job_names = (
        "stream_carrier_scorecard",
        "stream_model_monitor",
        "stream_update_model",
    )
    unrelated_messages = [
        message(i, 2**20 + i, flight_month=2) for i in range(10, 2_000)
    ]
    for table in ("flight_feed", "flight_schedule"):
        add_file(input_dir, table, [message(1, 1), *unrelated_messages])
    for name in job_names:
        JOBS[name](spark, input_dir, output_dir)
    # Corrupt the other flights' partitions so that any job that reads them fails.
    corrupted_zones = [
        zone
        for zone in output_dir.glob("*/rows-*/zone=*")
        if 1 not in set(pd.read_parquet(zone)["flight_id"])
    ]
    assert len({zone.parents[1] for zone in corrupted_zones}) == len(job_names)
    for path in (path for zone in corrupted_zones for path in zone.glob("*.parquet")):
        path.write_bytes(b"not Parquet")
    add_file(input_dir, "flight_feed", [message(5_000, 1, arr_delay="60")])
    for name in job_names[:2]:
        assert_tables_equal(
            JOBS[name](spark, input_dir, output_dir), run_sql(input_dir, JOB_SQL[name])
        )
    JOBS[job_names[2]](spark, input_dir, output_dir)
