"""Test audits, checks and scores on a small synthetic dataset against hand-computed results."""

import math
from datetime import date

import pandas as pd
import pytest

from tarmac.registry import JOBS
from tarmac.schemas import CSV_HEADER, RECORD_FIELDS
from tests.brute_force import buckets, sigmoid
from tests.live_tables import START, flight, message
from tests.support import rows_of, write_tables
from tests.test_training import make_flight as labelled

IDS = pd.DataFrame({"flight_id": range(100, 300)})
TRAINED, TESTED = (
    IDS["flight_id"][(buckets(IDS, "split") < 8_000) == is_train].tolist()
    for is_train in (True, False)
)
SAMPLED, UNSAMPLED = (
    IDS["flight_id"][(buckets(IDS, "sample") < 1_000) == in_sample].tolist()
    for in_sample in (True, False)
)

CARRIERS = [("AA", "Alpha"), ("A2", "Alpha"), ("BB", "Beta"), ("BB", "Beta")]
RECORDS = {
    1: (2023, 1, 1, 900, "AA", 1, "N1", "JFK", "LAX", "100", "1", "0", 0),
    2: (
        2023,
        1,
        1,
        900,
        "AA",
        1,
        "N1",
        "JFK",
        "LAX",
        "100",
        "1",
        "0",
        0,
    ),  # exact duplicate of record 1
    3: (
        2023,
        1,
        1,
        900,
        "AA",
        1,
        "N1",
        "JFK",
        "LAX",
        "100.0",
        "NA",
        "16",
        0,
    ),  # same departure, conflicting values
    4: (
        2023,
        1,
        2,
        800,
        "BB",
        2,
        None,
        "JFK",
        "LAX",
        "300",
        "30",
        "40",
        0,
    ),  # duplicated by the carrier join
    5: (2023, 1, 3, 700, "AA", 3, "n1", "JFK", "LAX", "200", "-2", "15", 0),
    6: (2023, 2, 1, 900, "AA", 4, "N2", "ORD", "LAX", "200", "NA", "NA", 1),
    7: (2023, 2, None, 900, "ZZ", 5, "N2", None, "LAX", "12 mi", "0", "5", 2),
    8: (2023, 2, 1, 900, None, 6, "N2", "ORD", "LAX", None, "0", "5", 0),
}
GOOD = '2023,1.9,2,900,AA,1,"N,1",JFK,LAX, 100 ,NA,16,0'
SHORT = "2023,3000000000,,x"
FILES = {
    "b.csv": [CSV_HEADER, GOOD, "  ", SHORT, CSV_HEADER],
    "a.txt": [CSV_HEADER, CSV_HEADER, SHORT, "  ", GOOD],
    "c.csv": [GOOD.replace("AA", "BB"), CSV_HEADER],
}
DAY = START.date()


def record(flight_id: int, **changes) -> dict:
    return {
        "flight_id": flight_id,
        **dict(zip(RECORD_FIELDS, RECORDS[flight_id], strict=True)),
        **changes,
    }


@pytest.fixture(scope="module")
def tables():
    lines = [
        (name, line_no, line)
        for name, file_lines in FILES.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    line_ids = [*SAMPLED[:5], *UNSAMPLED[:5], *SAMPLED[5:7]]
    weights = [(1, "intercept", 9.0), (2, "intercept", -2.0), (2, "distance", 1.0)]
    feed = [
        *[message(1, 1) | record(1, dep_delay="10")] * 2,
        message(2, 1.99) | record(1),  # reverts record 1 to its original values
        message(3, 2) | record(6, flight_month=3),
        message(4, 30, 7, withdrawn=True),
        message(5, 30),
    ]
    distances = {1: "1", 2: "2", 3: "3", 4: "3", 5: "NA"}
    return {
        "flights": list(map(record, RECORDS)),
        "carriers": [{"code": code, "description": name} for code, name in CARRIERS],
        "flight_lines": [
            {"line_id": line_id, "file_name": name, "line_no": line_no, "line": line}
            for line_id, (name, line_no, line) in zip(line_ids, lines, strict=True)
        ],
        "flight_feed": feed,
        "flight_schedule": [
            *(flight(n, distance=text) for n, text in distances.items()),
            flight(6, origin=None),
        ]
        * 2,
        "labelled_flights": [labelled(TRAINED[0], 5, 1.0)] * 2
        + [labelled(TESTED[0], 5, 0.0, "BB")],
        "model_weights": [
            dict(zip(("model_version", "feature", "weight"), row, strict=True))
            for row in weights
        ],
    }


@pytest.fixture(scope="module")
def folder(tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by_hand"), tables, parts=2)


def assert_rows(result, expected: list[tuple]) -> None:
    actual = rows_of(result)
    assert len(actual) == len(expected)
    for row in expected:
        assert pytest.approx(row) in actual


EXPECTED = {
    "audit_flight_files": [
        ("a.txt", True, 5, 1, 2, 1, 1),
        ("b.csv", True, 5, 1, 2, 1, 1),
        ("c.csv", False, 2, 0, 1, 1, 0),
    ],
    "find_resent_files": [
        ("a.txt", 5, "a.txt", False),
        ("b.csv", 5, "a.txt", True),
        ("c.csv", 2, "c.csv", False),
    ],
    "stream_prepare_training_set": [
        (SAMPLED[1], 1, 2, 100.0, 900.0, "AA", "JFK", 16.0, 1.0),
        *[(SAMPLED[5], 1, 2, 100.0, 900.0, "BB", "JFK", 16.0, 1.0)] * 2,
    ],
    "audit_carrier_lookup": [
        ("AA", 5, 1, 5, "ok", True),
        ("BB", 1, 2, 2, "repeated", False),
        ("ZZ", 1, 0, 0, "unlisted", False),
        (None, 1, 0, 0, "unlisted", False),
    ],
    "find_repeated_flights": [(1, 3, 3, 2)],
    "quarantine_incomplete_flights": [
        (6, "arr_delay", True),
        (7, "day_of_month,distance,carrier,origin", False),
        (8, "distance,carrier", False),
    ],
    "cleaning_loss_by_month": [
        (2023, 1, 5, 0, 0.0, 0, None),
        (2023, 2, 3, 3, 100.0, 2, "day_of_month,distance,carrier,origin"),
    ],
    "find_changed_months": [
        (2023, 1, 5, 5, 0, 0, False),
        (2023, 2, 3, 1, 2, 0, True),
        (2023, 3, 0, 1, 0, 1, True),
    ],
    "audit_flight_feed": [
        (DAY, 3, 1, 0, 1, 0, 2),
        (date(2025, 3, 28), 2, 0, 1, 0, 1, 0),
    ],
    "stream_airport_hourly_delays": [
        ("JFK", DAY, 1, 2, 0, 5.5),
        ("ORD", DAY, 2, 1, 1, None),
        ("XXA", date(2025, 3, 28), 6, 1, 0, None),
    ],
    "stream_daily_report": [
        (date(2023, 1, 1), 1.0, 5.33, 3),
        (date(2023, 1, 2), 30.0, 40.0, 2),
        (date(2023, 1, 3), -2.0, 15.0, 1),
    ],
    # The AUC pairs each late flight (3, and 4 twice) with each on-time flight (1, 2 and 5).
    "single_feature_baselines": [
        ("flight_month", 6, 3, 0.5),
        ("day_of_month", 6, 3, 5 / 9),
        ("distance", 6, 3, 7 / 9),
        ("crs_dep_time", 6, 3, 4 / 9),
        ("dep_delay", 5, 2, 1.0),
    ],
    # At JFK, the late flights on day 2 score 1/3 and the on-time flight on day 3 scores higher.
    "recent_history_baselines": [
        row
        for days in (1, 7, 28, 365)
        for row in [("origin", days, 3, 2, 0.0), ("carrier_code", days, 1, 0, None)]
        if row[:2] != ("carrier_code", 1)
    ],
    # The margin is the distance minus 2.
    "score_schedule": [
        (flight_id, 2, sigmoid(margin), float(margin > 0))
        for flight_id, margin in {1: -1, 2: 0, 3: 1, 4: 1, 6: -1}.items()
    ],
    "riskiest_departures": [
        ("XXA", DAY, 1, 3, sigmoid(1)),
        ("XXA", DAY, 2, 4, sigmoid(1)),
        ("XXA", DAY, 3, 2, 0.5),
    ],
    "stream_score_schedule": [
        ("XXA", DAY, 4, 1.5 + sigmoid(1), 2),
        (None, DAY, 1, sigmoid(-1), 0),
    ],
    "split_balance_report": [
        ("carrier_code", "AA", 2, 0, 2, 0, False),
        ("carrier_code", "BB", 0, 1, 0, 0, True),
        ("origin", "XXA", 2, 1, 2, 0, False),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, folder, name):
    assert_rows(JOBS[name](spark, folder), EXPECTED[name])


def test_load_keeps_malformed_lines_and_truncates_fractions(spark, folder):
    valid_row = (
        SAMPLED[1],
        "b.csv",
        2023,
        1,
        2,
        900.0,
        "AA",
        1,
        "N,1",
        "JFK",
        "LAX",
        100.0,
        None,
        16.0,
        0,
        False,
    )
    loaded = JOBS["load_flight_files"](spark, folder)
    assert loaded.count() == 5
    assert_rows(
        loaded.where("file_name = 'b.csv'"),
        [valid_row, (SAMPLED[3], "b.csv", 2023, *[None] * 12, True)],
    )


def test_schema_inference_picks_narrowest_compatible_type(spark, folder):
    inferred = JOBS["infer_file_schemas"](spark, folder).where(
        "file_name < 'c' AND column_no IN (1, 2, 3, 4, 10, 11)"
    )
    types = [
        (1, "Year", 2, "int"),
        (2, "Month", 2, "double"),
        (3, "DayofMonth", 1, "int"),
    ]
    types += [
        (4, "CRSDepTime", 2, "string"),
        (10, "Distance", 1, "double"),
        (11, "DepDelay", 1, "string"),
    ]
    assert_rows(
        inferred, [(name, *column) for name in ("a.txt", "b.csv") for column in types]
    )


def test_profile_counts_raw_values(spark, folder):
    profile = JOBS["profile_flight_columns"](spark, folder)
    expected = [
        ("day_of_month", 1, 3, 0, 1.0, 3.0),
        ("tail_num", 1, 3, 0, None, None),
        ("distance", 1, 5, 1, 100, 300),
    ]
    assert_rows(
        profile.where("column_name IN ('day_of_month', 'tail_num', 'distance')"),
        expected,
    )


def test_drift_equals_smoothed_population_stability_index(spark, folder):
    def compute_psi(training: list[float], upcoming: list[float]) -> float:
        proportions = zip(
            (n / sum(training) for n in training),
            (n / sum(upcoming) for n in upcoming),
            strict=True,
        )
        return sum((q - p) * math.log(q / p) for p, q in proportions)

    shifted = (2, compute_psi([3.5, 0.5], [0.5, 6.5]), 6)
    one_null = (2, compute_psi([3.5, 0.5], [5.5, 1.5]), 1)
    expected = [
        ("flight_month", *shifted),
        ("day_of_month", *shifted),
        ("distance", *one_null),
        ("origin", *one_null),
    ]
    expected += [
        ("crs_dep_time", 1, 0.0, 0),
        ("carrier_code", 2, compute_psi([2.5, 1.5], [6.5, 0.5]), 0),
    ]
    assert_rows(JOBS["feature_drift_report"](spark, folder), expected)


def test_worst_airports_requires_thirty_flights_and_breaks_ties_by_volume(
    spark, tables, tmp_path
):
    counts_by_origin = {
        "SMALL": (29, 29),
        "B": (30, 10),
        "A": (30, 10),
        "BUSY": (60, 20),
        "WORST": (31, 11),
    }
    flights = [
        record(1, origin=origin, arr_delay="16" if i < late_count else "15")
        for origin, (total, late_count) in counts_by_origin.items()
        for i in range(total)
    ]
    data_dir = write_tables(
        tmp_path, {"flights": flights, "carriers": tables["carriers"]}
    )
    ranked = [
        ("WORST", 31, 11, 35.48),
        ("BUSY", 60, 20, 33.33),
        ("A", 30, 10, 33.33),
        ("B", 30, 10, 33.33),
    ]
    assert_rows(
        JOBS["worst_airports_by_year"](spark, data_dir),
        [(2023, n, *row) for n, row in enumerate(ranked, 1)],
    )


def test_departure_in_both_splits_counts_as_leakage(spark, tables, tmp_path):
    flight_nums = {
        TRAINED[0]: 1,
        TESTED[0]: 1,
        TESTED[1]: 2,
        TESTED[2]: 2,
        TRAINED[1]: None,
        TESTED[3]: None,
    }
    flights = [
        record(1, flight_num=number) | {"flight_id": flight_id}
        for flight_id, number in flight_nums.items()
    ]
    data_dir = write_tables(
        tmp_path, {"flights": flights, "carriers": tables["carriers"]}
    )
    assert_rows(JOBS["measure_split_leakage"](spark, data_dir), [("AA", 4, 1, 25.0)])
