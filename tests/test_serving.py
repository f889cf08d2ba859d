"""Tests for gating, serving and restoring model versions, and for training without a split key."""

import math

import numpy as np
import pandas as pd
import pytest

from tarmac.jobs import release, serving, stages
from tarmac.jobs.common_sql import CLEAN_SUBQUERY
from tarmac.jobs.stages import GateFailedError, ReleasePaths, Settings
from tarmac.models import classifier, store
from tarmac.models.linear import WEIGHT_COLUMNS
from tarmac.sources.catalog import load, table_path
from tarmac.workspace import create_local_dataframe
from tests import brute_force
from tests.support import rows_of, run_sql, write_tables
from tests.test_training import make_flight


def make_schedule_row(flight_id: int, distance: str) -> dict:
    return {
        "flight_id": flight_id,
        "flight_month": 1,
        "day_of_month": 1,
        "crs_dep_time": 900,
        "distance": distance,
    }


@pytest.fixture
def four_versions(tmp_path):
    """Write input tables with four model versions.

    The longer holdout flight is the late one, so versions with a negative slope fail the gate.
    """
    slopes = enumerate([-1.0, math.log(3), -2.0, 0.0], 1)
    tables = {
        "model_weights": [
            {"model_version": version, "feature": "distance", "weight": slope}
            for version, slope in slopes
        ],
        "holdout_flights": [make_flight(1, 1, 0), make_flight(2, 2, 1)],
        "flight_schedule": [
            make_schedule_row(7, "1"),
            make_schedule_row(7, "1"),
            make_schedule_row(8, " 0 "),
            make_schedule_row(9, "NA"),
        ],
    }
    return write_tables(tmp_path / "data", tables)


def test_serves_latest_version_that_passed_gate(spark, four_versions, tmp_path):
    assert rows_of(
        serving.serve_released_model(spark, four_versions, tmp_path / "out")
    ) == [
        (1, 0.0, "failed", None, 0, 0.0),
        (2, 1.0, "passed", 2, 2, pytest.approx(0.75 + 0.5)),
        (3, 0.0, "failed", 2, 2, pytest.approx(0.75 + 0.5)),
        (4, 0.5, "passed", 4, 2, 1.0),
    ]
    store_path = str(tmp_path / "out" / "released_models")
    weights = create_local_dataframe(spark, [("distance", None, 5.0)], WEIGHT_COLUMNS)
    rerun_result = serving.release_version(
        weights, 3, load(spark, four_versions, "holdout_flights"), store_path
    )
    assert rerun_result == {"auroc": 0.0, "status": "failed"}
    assert len(list((tmp_path / "out").glob("released_models/_gates/*/*.json"))) == 4

    assert store.register(weights, store_path) == 5
    predictions = serving.serve(
        spark,
        table_path(four_versions, "flight_schedule"),
        store_path,
        str(tmp_path / "predictions"),
    )
    assert rows_of(predictions) == [(7, 4, 0.5), (8, 4, 0.5)]


def test_failed_release_stays_registered_but_is_not_served(spark, data_dir, tmp_path):
    inputs = [table_path(data_dir, name) for name in ("flights", "carriers")]
    paths = ReleasePaths.within(str(tmp_path))
    release.release(spark, *inputs, str(tmp_path))
    with pytest.raises(GateFailedError):
        release.release(spark, *inputs, str(tmp_path), Settings(seed=1, min_auroc=0.99))
    assert store.highest_version(spark, paths.model_store) == 2
    assert store.load_served_model(spark, paths.model_store).names == [1]


def test_each_version_is_restored_with_its_own_category_indices(
    spark, data_dir, tmp_path
):
    result = serving.restore_model_version(spark, data_dir, tmp_path).toPandas()
    assert result["probability"].tolist() == result["probability_at_release"].tolist()
    assert not result.duplicated(["model_version", "flight_id"]).any()
    schedule = pd.read_parquet(table_path(data_dir, "flight_schedule")).drop_duplicates(
        "flight_id"
    )
    schedule = schedule.rename(columns={"unique_carrier": "carrier_code"})
    tables = [
        brute_force.labelled(data_dir, name)
        for name in ("labelled_flights", "holdout_flights")
    ]
    for version, version_df in result.merge(schedule, on="flight_id").groupby(
        "model_version"
    ):
        train_df = pd.concat(tables[:version])
        in_vocab = True
        for category_col, index_col in (
            ("carrier_code", "carrier_index"),
            ("origin", "origin_index"),
        ):
            ranked_counts = sorted(
                train_df[category_col].value_counts().items(),
                key=lambda item: (-item[1], item[0]),
            )
            index_by_code = {
                code: index for index, (code, _) in enumerate(ranked_counts)
            }
            assert version_df[index_col].tolist() == [
                index_by_code.get(code, len(index_by_code))
                for code in version_df[category_col]
            ]
            in_vocab &= version_df[index_col] < len(index_by_code)
        expected_probs = brute_force.sigmoid(
            brute_force.fit(train_df)(version_df[in_vocab].astype({"distance": float}))
        )
        assert (
            np.abs(expected_probs - version_df["probability"][in_vocab]).mean() <= 0.01
        )
    with pytest.raises(store.UnknownVersionError, match="version 3"):
        store.load_classifier(spark, str(tmp_path / "whole_models"), 3)


def test_interrupted_registration_leaves_no_loadable_version(
    spark, odd_dir, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise OSError("stopped for the test")

    model = classifier.fit_classifier(load(spark, odd_dir, "labelled_flights"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr("tarmac.files.publish", simulate_failure)
        store.register_classifier(spark, model, str(tmp_path))
    with pytest.raises(store.UnknownVersionError):
        store.load_classifier(spark, str(tmp_path), 1)
    assert store.register_classifier(spark, model, str(tmp_path)) == 1


def test_training_without_key_samples_duplicates_independently_and_is_deterministic(
    spark, tmp_path
):
    records = [
        {
            **make_schedule_row(0, str(100 * late)),
            "arr_delay": str(30 * late),
            "flight_id": None,
        }
        for late in (0, 1)
    ]
    flights = [
        record | {"unique_carrier": "AA", "origin": "XXA"} for record in records
    ] * 3_000
    input_dir = write_tables(
        tmp_path / "data",
        {"flights": flights, "carriers": [{"code": "AA"}] * 2},
        parts=2,
    )
    first_run, second_run = (
        stages.train_without_key(spark, input_dir, tmp_path / name)
        for name in ("first", "second")
    )
    assert rows_of(first_run.drop("probability")) == rows_of(
        second_run.drop("probability")
    )
    ((clean_count,),) = rows_of(
        run_sql(input_dir, f"SELECT count(*) FROM {CLEAN_SUBQUERY}")
    )
    splits = first_run.toPandas()["split"]
    assert len(splits) == pytest.approx(
        0.1 * clean_count, abs=5 * math.sqrt(0.09 * clean_count)
    )
    assert (splits == "train").sum() == pytest.approx(
        0.8 * len(splits), abs=5 * math.sqrt(0.16 * len(splits))
    )
    stored_test_df = spark.read.parquet(str(tmp_path / "first" / "test"))
    assert "flight_id" not in stored_test_df.columns
    assert rows_of(stored_test_df) == rows_of(
        first_run.where("split = 'test'").select(*stored_test_df.columns)
    )


def test_unknown_split_key_raises_error(spark, odd_dir, tmp_path):
    paths = (
        table_path(odd_dir, "labelled_flights"),
        str(tmp_path / "test"),
        str(tmp_path / "model"),
    )
    with pytest.raises(ValueError, match="no column flihgt_id"):
        stages.train(spark, *paths, settings=Settings(key="flihgt_id"))
