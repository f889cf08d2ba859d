"""Tests for the evaluation jobs against hand-computed metrics for six synthetic flights and two models."""

import math

import pytest

from tarmac.jobs import evaluation
from tests.support import rows_of, write_tables

FIELDS = ("flight_id", "distance", "carrier_code", "origin", "label")
# The current model's margin is distance - 2, giving 2, 1, 1, -1 and -2. The previous model has the opposite signs.
FLIGHTS = [
    (1, 4.0, "AA", "JFK", 1.0),
    (2, 3.0, "AA", "JFK", 0.0),
    (3, 3.0, "BB", "JFK", 1.0),  # Same score as flight 2
    (4, 1.0, "BB", "ORD", 1.0),
    (5, 0.0, "AA", "ORD", 0.0),
    (6, None, "AA", "ORD", 1.0),  # Null distance, so it cannot be scored
]
WEIGHTS = [
    (1, "intercept", 2.0),
    (1, "distance", -1.0),
    (2, "intercept", -2.0),
    (2, "distance", 1.0),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    schedule_fields = {"flight_month": 1, "day_of_month": 1, "crs_dep_time": 900.0}
    tables = {
        "holdout_flights": [
            {**schedule_fields, **dict(zip(FIELDS, flight, strict=True))}
            for flight in FLIGHTS
        ],
        "model_weights": [
            dict(zip(("model_version", "feature", "weight"), row, strict=True))
            for row in WEIGHTS
        ],
    }
    return write_tables(tmp_path_factory.mktemp("scored_by_hand"), tables, parts=2)


def test_quality_gate_counts_ties_as_half_and_fails_model_worse_than_chance(
    spark, folder
):
    assert rows_of(evaluation.gate_model_versions(spark, folder)) == [
        (1, 3, 2, 1.5 / 6, "failed"),
        (2, 3, 2, 4.5 / 6, "passed"),
    ]


def test_negated_weights_flip_every_prediction(spark, folder):
    previous, current = (
        evaluation.compare_model_versions(spark, folder)
        .orderBy("model_version")
        .collect()
    )
    expected_loss = (
        sum(math.log1p(math.exp(-margin)) for margin in (2, -1, 1, -1, 2)) / 5
    )
    assert (previous.accuracy, previous.flipped_rows) == (pytest.approx(0.4), None)
    assert (current.accuracy, current.log_loss, current.flipped_rows) == pytest.approx(
        (0.6, expected_loss, 5)
    )


def test_auroc_is_null_for_single_class_segment(spark, folder):
    assert rows_of(evaluation.auroc_by_segment(spark, folder)) == [
        ("carrier_code", "BB", 2, 2, None),
        ("carrier_code", "AA", 3, 1, 1.0),
        ("origin", "JFK", 3, 2, 0.75),
        ("origin", "ORD", 2, 1, 1.0),
    ]


def test_confidence_interval_uses_delong_variance_and_is_capped_at_one(spark, folder):
    # DeLong placement values are 1, 3/4, 1/2 for late flights and 1/2, 1 for the rest: sample variances 1/16 and 1/8.
    std_error = math.sqrt(1 / 16 / 3 + 1 / 8 / 2)
    (interval,) = rows_of(evaluation.auroc_confidence_interval(spark, folder))
    assert interval == pytest.approx((2, 0.75, 0.75 - 1.959964 * std_error, 1.0))


def test_tied_scores_produce_one_roc_point(spark, folder):
    curve = evaluation.roc_curve(spark, folder).select(
        "point_no", "margin", "tpr", "fpr"
    )
    assert rows_of(curve) == [
        (1, 2.0, 1 / 3, 0.0),
        (2, 1.0, 2 / 3, 0.5),
        (3, -1.0, 1.0, 0.5),
        (4, -2.0, 1.0, 1.0),
    ]


def test_precision_is_null_for_threshold_with_no_predicted_positives(spark, folder):
    sweep = evaluation.decision_threshold_sweep(spark, folder).collect()
    metrics = {
        row.threshold_pct: (row.tp, row.fp, row.fn, row.tn, row.precision_rate)
        for row in sweep
    }
    assert [metrics[pct] for pct in (10, 25, 50, 75, 90)] == [
        (3, 2, 0, 0, 0.6),
        (3, 1, 0, 1, 0.75),
        (2, 1, 1, 1, 2 / 3),
        (1, 0, 2, 2, 1.0),
        (0, 0, 3, 2, None),
    ]


def test_calibration_spreads_rows_across_deciles_and_breaks_ties_by_id(spark, folder):
    report = evaluation.calibration_report(spark, folder).select(
        "decile", "test_rows", "late_rows"
    )
    assert rows_of(report) == [(1, 1, 1), (3, 1, 0), (5, 1, 1), (7, 1, 1), (9, 1, 0)]
