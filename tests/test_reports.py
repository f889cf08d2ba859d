"""Tests for the reports, using eight synthetic flights and hand-calculated expected values."""

from datetime import date

import pytest

from tarmac.jobs import reports
from tests.support import rows_of, write_tables

CARRIERS = {"AA": "Alpha", "A2": "Alpha", "BB": "Beta"}
FIELDS = "flight_year flight_month day_of_month crs_dep_time unique_carrier origin dest dep_delay arr_delay cancelled"
FLIGHTS = [
    (
        2023,
        1,
        2,
        630,
        "AA",
        "JFK",
        "LAX",
        "10",
        "15",
        0,
    ),  # Monday; exactly 15 minutes is not late
    (2023, 1, 2, 659, "AA", "JFK", "LAX", "NA", "16", 0),
    (
        2023,
        1,
        8,
        2359,
        "A2",
        "JFK",
        "LAX",
        "20",
        "40",
        1,
    ),  # Last day whose 7-day window includes 2 January
    (2023, 1, 9, 600, "AA", "JFK", "LAX", "60", "-3", 0),
    (2024, 1, 1, 1275, "AA", "ORD", None, "-5", "31", 0),  # Invalid time
    (2024, 2, 30, 900, "BB", "ORD", "JFK", "1", "0", 0),  # Invalid date
    (
        2024,
        1,
        1,
        900,
        "BB",
        "ORD",
        "JFK",
        "NA",
        "NA",
        1,
    ),  # Dropped by cleaning: missing arrival delay
    (
        2024,
        1,
        1,
        900,
        "ZZ",
        "ORD",
        "JFK",
        "5",
        "100",
        0,
    ),  # Dropped by cleaning: unknown carrier
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    records = (dict(zip(FIELDS.split(), flight, strict=True)) for flight in FLIGHTS)
    tables = {
        "flights": [
            {"flight_id": flight_id, "distance": "500", **record}
            for flight_id, record in enumerate(records)
        ],
        "carriers": [
            {"code": code, "description": name} for code, name in CARRIERS.items()
        ],
    }
    return write_tables(tmp_path_factory.mktemp("by_hand"), tables, parts=2)


def test_daily_report_sorts_by_date_with_invalid_date_first(spark, folder):
    report = reports.daily_delay_report(spark, folder)
    assert rows_of(
        report.select(
            "row_no", "flight_date", "avg_dep_delay", "avg_arr_delay", "total_flights"
        )
    ) == [
        (1, None, 1.0, 0.0, 1),
        (2, date(2023, 1, 2), 10.0, 15.5, 2),
        (3, date(2023, 1, 8), 20.0, 40.0, 1),
        (4, date(2023, 1, 9), 60.0, -3.0, 1),
        (5, date(2024, 1, 1), -5.0, 31.0, 1),
    ]


def test_scorecard_groups_carrier_codes_by_name(spark, folder):
    report = reports.carrier_scorecard(spark, folder)
    assert rows_of(
        report.select(
            "row_no", "carrier_name", "avg_arr_delay", "total_flights", "cancel_rate"
        )
    ) == [
        (1, "Alpha", 19.8, 5, 20.0),
        (2, "Beta", 0.0, 1, 0.0),
    ]


def test_missing_delay_is_included_in_count_but_excluded_from_mean(spark, folder):
    report = reports.airport_traffic_report(spark, folder)
    assert rows_of(
        report.select("row_no", "origin", "total_departures", "avg_dep_delay")
    ) == [
        (1, "JFK", 4, 30.0),
        (2, "ORD", 2, -2.0),
    ]


def test_cancellation_rate_includes_rows_dropped_by_cleaning(spark, folder):
    assert rows_of(reports.cancellation_rate_all_flights(spark, folder)) == [
        (None, 1, 0, 0.0, 100.0),
        ("Alpha", 5, 1, 20.0, 19.8),
        ("Beta", 2, 1, 50.0, 0.0),
    ]


def test_weekdays_start_on_monday_and_invalid_dates_and_times_are_null(spark, folder):
    assert rows_of(reports.late_rate_by_departure_hour(spark, folder)) == [
        (None, 9, 1, 0, 0.0, 0.0),
        (1, None, 1, 1, 100.0, 31.0),
        (1, 6, 3, 1, 33.33, 9.33),
        (7, 23, 1, 1, 100.0, 40.0),
    ]


def test_monthly_trend_compares_year_over_year(spark, folder):
    assert set(rows_of(reports.carrier_monthly_trend(spark, folder))) == {
        ("A2", date(2023, 1, 1), 1, 40.0, 100.0, None),
        ("AA", date(2023, 1, 1), 3, 9.33, 33.33, None),
        ("AA", date(2024, 1, 1), 1, 31.0, 100.0, 33.33),
    }


def test_route_report_interpolates_median_and_keeps_null_destination(spark, folder):
    assert rows_of(reports.route_delay_report(spark, folder)) == [
        ("JFK", "LAX", 4, 2, 17.0, 15.5, 50.0),
        ("ORD", None, 1, 1, 31.0, 31.0, 100.0),
        ("ORD", "JFK", 1, 1, 0.0, 0.0, 0.0),
    ]


def test_rolling_window_spans_seven_calendar_days(spark, folder):
    assert rows_of(reports.rolling_airport_delay(spark, folder)) == [
        ("JFK", date(2023, 1, 2), 2, 10.0, 2, 10.0),
        ("JFK", date(2023, 1, 8), 1, 20.0, 3, 15.0),
        ("JFK", date(2023, 1, 9), 1, 60.0, 2, 40.0),
        ("ORD", date(2024, 1, 1), 1, -5.0, 1, -5.0),
    ]


def test_delay_equal_to_threshold_is_not_late(spark, folder):
    sweep = reports.label_threshold_sweep(spark, folder).filter("carrier_code = 'AA'")
    assert rows_of(sweep.select("threshold_minutes", "late_flights", "late_pct")) == [
        (0, 3, 75.0),
        (15, 2, 50.0),
        (30, 1, 25.0),
        (60, 0, 0.0),
        (120, 0, 0.0),
        (180, 0, 0.0),
    ]


def test_subtotals_average_over_flights_not_groups(spark, folder):
    totals = reports.dashboard_subtotals(spark, folder).filter(
        "grouped_by IN ('all', 'y')"
    )
    assert rows_of(totals.drop("carrier_name", "origin")) == [
        ("all", None, 6, 3, 17.2, 16.5),
        ("y", 2023, 4, 2, 30.0, 17.0),
        ("y", 2024, 2, 1, -2.0, 15.5),
    ]
