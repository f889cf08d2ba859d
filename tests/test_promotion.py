"""Tests for retraining against a model store and serving the promoted model."""

import math

import numpy as np
import pandas as pd
import pytest

from tarmac.cli import main
from tarmac.jobs import serving, training
from tarmac.models import promotion, store
from tarmac.sources.catalog import table_path
from tests import brute_force
from tests.support import rows_of, write_tables
from tests.test_serving import make_schedule_row
from tests.test_training import make_flight

# A quarter of AA's flights are late, and three quarters of BB's.
TRAINING = [make_flight(n, 1, float(n % 4 == 0)) for n in range(4)] + [
    make_flight(n, 1, float(n > 4), "BB") for n in range(4, 8)
]
SCHEDULE = [make_schedule_row(7, "1") | {"unique_carrier": "BB"}] * 2 + [
    make_schedule_row(9, "NA")
]


def tables(
    tmp_path, slopes: dict, late_carrier: str = "BB", train_rows=TRAINING
) -> str:
    """Write the input tables and return their directory.

    The longer holdout flight is the late one, so a stored version with a negative slope fails the gate.
    """
    (on_time_carrier,) = {"AA", "BB"} - {late_carrier}
    weights = [
        {"model_version": version, "feature": "distance", "weight": slope}
        for version, slope in slopes.items()
    ]
    test_rows = [
        make_flight(1, 1, 0, on_time_carrier),
        make_flight(2, 2, 1, late_carrier),
    ]
    rows_by_table = {
        "labelled_flights": train_rows,
        "holdout_flights": test_rows,
        "model_weights": weights,
    }
    return write_tables(
        tmp_path / "data", rows_by_table | {"flight_schedule": SCHEDULE}
    )


def test_promotion_requires_strictly_higher_auroc_than_incumbent(spark, tmp_path):
    result = serving.retrain_and_serve(
        spark, tables(tmp_path, {2: -1.0, 3: 9.0, 5: math.log(4)}), tmp_path / "out"
    )
    assert rows_of(result) == [
        (2, 7, 0.0, 1.0, 3, pytest.approx(0.75, abs=1e-3)),
        (5, 7, 1.0, 1.0, 5, pytest.approx(0.8)),
    ]
    assert set(pd.read_parquet(tmp_path / "out/against_5/store")["model_version"]) == {
        5
    }


@pytest.mark.parametrize(
    "train", [TRAINING, []], ids=["poor_candidate", "no_candidate"]
)
def test_nothing_is_served_if_neither_model_passes(spark, tmp_path, train):
    assert (
        serving.retrain_and_serve(
            spark, tables(tmp_path, {1: -1.0}, "AA", train), tmp_path / "out"
        ).count()
        == 0
    )
    assert promotion.decisions(spark, f"{tmp_path}/out/against_1/store") == [
        (1, 0.0, 0.0 if train else None, False, 1)
    ]


@pytest.mark.parametrize("step", ["register", "record_gate"])
def test_interrupted_release_keeps_incumbent_and_completes_on_rerun(
    spark, tmp_path, monkeypatch, step
):
    def simulate_failure(*_, **__):
        raise OSError("stopped for the test")

    input_dir = tables(tmp_path, {1: 0.0})
    store_path = str(tmp_path / "out/model_store")
    store.record_gate(spark, store_path, 1, 0.5, store.PASSED)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(store, step, simulate_failure)
        training.retrain_and_promote(spark, input_dir, tmp_path / "out")
    assert store.served_version(spark, store_path) == 1

    monkeypatch.setattr(promotion, "fit_model", simulate_failure)
    assert rows_of(
        training.retrain_and_promote(spark, input_dir, tmp_path / "out")
    ) == [(1, 0.5, 1.0, True, 2)]
    predictions = serving.serve(
        spark,
        table_path(input_dir, "flight_schedule"),
        store_path,
        str(tmp_path / "served"),
    )
    assert rows_of(predictions) == [(7, 2, pytest.approx(0.75, abs=1e-3))]
    assert store.highest_version(spark, store_path) == 2


def test_retrain_command_initialises_empty_store_and_rerun_adds_no_version(
    spark, tmp_path
):
    input_dir = tables(tmp_path, {})
    inputs = {
        "training": "labelled_flights",
        "test": "holdout_flights",
        "schedule": "flight_schedule",
    }
    command = [
        "retrain",
        f"--store={tmp_path}/store",
        f"--predictions={tmp_path}/served",
    ]
    command += [
        f"--{option}={table_path(input_dir, name)}" for option, name in inputs.items()
    ]
    assert main(command) == main(command) == 0
    assert promotion.decisions(spark, f"{tmp_path}/store") == [
        (None, None, 1.0, True, 1),
        (1, 1.0, 1.0, False, 1),
    ]
    assert pd.read_parquet(tmp_path / "served")["model_version"].tolist() == [1]


def test_promoted_model_is_close_to_converged_reference_fit(spark, data_dir):
    train_df, test_df = (
        brute_force.labelled(data_dir, name)
        for name in ("labelled_flights", "holdout_flights")
    )
    result = serving.retrain_and_serve(spark, data_dir).toPandas()
    reference_model = brute_force.fit(train_df)
    assert not result.duplicated(["incumbent_version", "flight_id"]).any()
    np.testing.assert_allclose(
        result["candidate_auroc"],
        brute_force.auroc(reference_model(test_df), test_df["label"]),
        atol=0.02,
    )
    schedule = pd.read_parquet(table_path(data_dir, "flight_schedule")).drop_duplicates(
        "flight_id"
    )
    served_df = result[result["served_version"] > result["incumbent_version"]].merge(
        schedule, on="flight_id"
    )
    served_df = served_df.rename(columns={"unique_carrier": "carrier_code"}).astype(
        {"distance": float}
    )
    in_vocab_df = served_df[
        served_df["carrier_code"].isin(train_df["carrier_code"])
        & served_df["origin"].isin(train_df["origin"])
    ]
    assert (
        np.abs(
            brute_force.sigmoid(reference_model(in_vocab_df))
            - in_vocab_df["probability"]
        ).mean()
        <= 0.01
    )
