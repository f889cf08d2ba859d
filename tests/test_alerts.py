"""Test overdue outcomes and drift alarms against hand-computed cases and a sequential reference."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from tarmac.operators.cusum import OPENING, AlarmRule, cusum
from tarmac.streaming import alerts
from tarmac.workspace import create_local_dataframe
from tests.live_tables import START, flight, message
from tests.support import add_file, rows_of, write_tables


def day(offset: int):
    return (START + timedelta(days=offset)).date()


@pytest.mark.parametrize("run_rows", [150, 10_000])
def test_cusum_matches_sequential_reference_for_any_chunk_size(spark, run_rows):
    rng = random.Random(8)
    rule = AlarmRule(slack=0.05, limit=2.0)
    series = {
        "hot": [rng.uniform(-1, 1.1) for _ in range(3_000)],
        "never forgets": [0.06] * 400,
        "lone": [0.55],
    }
    rows = [
        (key, i // 70, i, value, 1.5)
        for key, values in series.items()
        for i, value in enumerate(values)
    ]
    levels = dict.fromkeys(series, 1.5)
    closing_levels = {}
    alarms = []
    for key, period, i, value, _ in rows:
        levels[key] = max(0.0, levels[key] + value - rule.slack)
        if levels[key] >= rule.limit:
            levels[key] = 0.0
            alarms.append((key, period, i))
        closing_levels[key, period] = levels[key]
    row_counts = Counter(row[:2] for row in rows)
    alarm_counts = Counter(alarm[:2] for alarm in alarms)
    rng.shuffle(rows)
    df = create_local_dataframe(
        spark, rows, f"key string, period int, at int, value double, {OPENING} double"
    )
    result = cusum(df, "key", ["period", "at"], "value", rule, run_rows)
    assert rows_of(result.periods) == sorted(
        (*group, row_counts[group], alarm_counts[group], level)
        for group, level in closing_levels.items()
    )
    assert rows_of(result.alarms) == sorted(alarms)


def test_late_arriving_outcome_moves_alarm_to_another_day(
    spark, tmp_path, own_shared_folder
):
    constant_model = {
        "model_weights": [{"model_version": 1, "feature": "intercept", "weight": 0.0}]
    }
    data_dir = write_tables(tmp_path / "data", constant_model)
    out = tmp_path / "out"
    # Each delayed flight adds 0.45 to the CUSUM, so the twelfth raises the alarm. An on-time flight subtracts 0.55.
    hours = [1, 2, *range(240, 250), 480, 481]
    delayed = [
        message(message_id, hour, arr_delay="16")
        for message_id, hour in enumerate(hours)
    ]
    invalid = [
        message(50, 3, arr_delay="NA"),
        message(51, 3, arr_delay="99", distance=None),
    ]
    add_file(
        data_dir,
        "flight_feed",
        [
            *delayed,
            delayed[0],
            *invalid,
            message(52, 3, arr_delay="99", unique_carrier="BB"),
        ],
    )
    assert rows_of(alerts.stream_drift_alarms(spark, data_dir, out)) == [
        ("AA", day(0), 2, 0, pytest.approx(0.9)),
        ("AA", day(10), 10, 1, 0.0),
        ("AA", day(20), 2, 0, pytest.approx(0.9)),
        ("BB", day(0), 1, 0, pytest.approx(0.45)),
    ]
    assert rows_of(
        alerts.drift_alarms_table(spark, out)
        .read()
        .select("unique_carrier", "message_id")
    ) == [("AA", 11)]

    add_file(data_dir, "flight_feed", [message(60, 240.5, arr_delay="15"), delayed[1]])
    assert rows_of(alerts.stream_drift_alarms(spark, data_dir, out))[1:3] == [
        ("AA", day(10), 11, 0, pytest.approx(4.85)),
        ("AA", day(20), 2, 1, pytest.approx(0.45)),
    ]
    assert rows_of(
        alerts.drift_alarms_table(spark, out)
        .read()
        .select("unique_carrier", "message_id")
    ) == [("AA", 12)]
    assert rows_of(
        alerts.drift_days_table(spark, out).written(1).select("sent_date")
    ) == [(day(10),), (day(20),)]
    assert not list((own_shared_folder / "tarmac").iterdir())


def test_flights_become_overdue_by_event_time_and_clear_on_late_arriving_data(
    spark, tmp_path
):
    schedule = [
        *map(flight, (1, 1, 2, 3, 4)),
        flight(5, day=20),
        flight(6, flight_month=13),
    ]
    data_dir = write_tables(tmp_path / "data", {"flight_schedule": schedule})
    out = tmp_path / "out"

    def ingest_and_get_overdue(*messages: dict) -> dict:
        add_file(data_dir, "flight_feed", messages)
        return dict(
            alerts.stream_overdue_outcomes(spark, data_dir, out)
            .select("flight_id", "closed_by")
            .collect()
        )

    assert (
        ingest_and_get_overdue(
            message(1, 71.9, 1, arr_delay="NA"), message(2, 9, 2, cancelled=1)
        )
        == {}
    )
    assert ingest_and_get_overdue(message(3, 72), message(4, 5, 8, withdrawn=True)) == {
        1: None,
        3: None,
        4: None,
    }
    add_file(data_dir, "flight_schedule", [flight(7), flight(8)])
    closed_late = [message(message_id, 72, 3, arr_delay="0") for message_id in (7, 6)]
    before_deadline = message(5, 71.9, 1, arr_delay=" 3 ")
    assert ingest_and_get_overdue(
        before_deadline, *closed_late, message(8, 23 * 24, 99)
    ) == {3: 6, 4: None, 5: None, 7: None}
    assert 4 not in [
        row.flight_id for row in alerts.overdue_table(spark, out).written(2).collect()
    ]
