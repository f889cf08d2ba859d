"""Tests for the model training jobs, compared against a reference fit on the same rows."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tarmac.jobs import experiments, stages, training
from tarmac.jobs.common_sql import CLEAN_SUBQUERY
from tarmac.models import classifier
from tarmac.operators import roc
from tarmac.plans.experiments import run_feature_ablation
from tests import brute_force, odd_tables
from tests.brute_force import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    auroc,
    buckets,
    fit,
    log_loss,
    sigmoid,
)
from tests.support import (
    max_aggregate_output_rows,
    physical_plan,
    run_sql,
    write_tables,
)


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def train(folder):
    return brute_force.labelled(folder, "labelled_flights")


@pytest.fixture
def test(folder):
    return brute_force.labelled(folder, "holdout_flights")


@pytest.fixture
def measured(monkeypatch):
    """Capture the AUROC DataFrames computed by the experiments."""
    auroc_dfs = []

    def auroc_spy(*args):
        auroc_dfs.append(roc.auroc(*args))
        return auroc_dfs[-1]

    monkeypatch.setattr("tarmac.plans.experiments.auroc", auroc_spy)
    return auroc_dfs


def align_by_flight_id(result_df, expected_pdf: pd.DataFrame) -> pd.DataFrame:
    """Return the result in the expected row order, asserting that flight IDs are unique and IDs and labels match."""
    result_pdf = result_df.toPandas().set_index("flight_id", verify_integrity=True)
    assert set(result_pdf.index) == set(expected_pdf["flight_id"])
    result_pdf = result_pdf.loc[expected_pdf["flight_id"]].reset_index()
    assert result_pdf["label"].tolist() == expected_pdf["label"].tolist()
    return result_pdf


def load_clean_labelled(folder: str) -> pd.DataFrame:
    columns = ", ".join(
        ["flight_id", "flight_year", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    )
    return run_sql(
        folder,
        f"SELECT {columns}, CAST(arr_delay > 15 AS DOUBLE) AS label FROM {CLEAN_SUBQUERY}",
    ).to_pandas()


def test_train_stage_approximates_reference_fit_on_train_split(spark, folder, train):
    result = align_by_flight_id(stages.train_delay_model(spark, folder), train)
    is_train = buckets(train, "split") < 8000
    assert result["split"].tolist() == np.where(is_train, "train", "test").tolist()
    reference_margins = fit(train[is_train])(train)
    labels = train["label"]
    probability = result["probability"].to_numpy()
    margins = np.log(probability / (1 - probability))
    assert log_loss(margins[is_train], labels[is_train]) <= 1.01 * log_loss(
        reference_margins[is_train], labels[is_train]
    )
    assert auroc(margins[~is_train], labels[~is_train]) == pytest.approx(
        auroc(reference_margins[~is_train], labels[~is_train]), abs=0.02
    )


def test_reloaded_model_matches_original_predictions(spark, folder, train, test):
    result = align_by_flight_id(training.save_and_reload_model(spark, folder), test)
    assert result["probability_before"].tolist() == result["probability_after"].tolist()
    reference_auroc = auroc(fit(train)(test), test["label"])
    assert auroc(result["probability_after"], test["label"]) == pytest.approx(
        reference_auroc, abs=0.02
    )


def test_exported_weights_support_standalone_scoring(spark, folder, train):
    weights = training.export_model_weights(spark, folder).toPandas()
    expected = {(name, None) for name in ["intercept", *NUMERIC_FEATURES]}
    expected |= {
        (name, value) for name in CATEGORICAL_FEATURES for value in train[name]
    }
    assert sorted(
        zip(weights["feature"], weights["category"], strict=True), key=str
    ) == sorted(expected, key=str)
    assert np.isfinite(weights["weight"]).all()
    actual_loss = log_loss(brute_force.compute_margins(train, weights), train["label"])
    assert actual_loss <= 1.01 * log_loss(fit(train)(train), train["label"])


def test_converged_classifier_matches_reference_probabilities(spark, folder, train):
    result = align_by_flight_id(training.fit_converged_classifier(spark, folder), train)
    np.testing.assert_allclose(
        result["probability"], sigmoid(fit(train)(train)), atol=1e-4
    )


def test_ridge_classifier_matches_reference_probabilities(spark, folder, train, test):
    result = align_by_flight_id(training.fit_ridge_classifier(spark, folder), test)
    np.testing.assert_allclose(
        result["probability"], sigmoid(fit(train, penalty=0.01)(test)), atol=1e-6
    )


def test_training_on_all_flights_scores_test_split(spark, folder, tmp_path):
    flights = load_clean_labelled(folder)
    is_train = buckets(flights, "split") < 8000
    test = flights[~is_train]
    result = align_by_flight_id(
        training.train_on_all_flights(spark, folder, tmp_path), test
    )
    reference_margins = fit(flights[is_train])(test)
    stored_weights = pd.read_parquet(tmp_path / "all_flights_model_store")
    np.testing.assert_allclose(
        sigmoid(brute_force.compute_margins(test, stored_weights)),
        result["probability"],
    )
    assert auroc(result["probability"], test["label"]) == pytest.approx(
        auroc(reference_margins, test["label"]), abs=0.02
    )
    assert result["probability"].mean() == pytest.approx(
        sigmoid(reference_margins).mean(), abs=0.01
    )


def test_challenger_outperforms_linear_model_and_can_be_reloaded(
    spark, data_dir, tmp_path
):
    train, test = (
        brute_force.labelled(data_dir, name)
        for name in ("labelled_flights", "holdout_flights")
    )
    result = align_by_flight_id(
        training.train_nonlinear_challenger(spark, data_dir, tmp_path), test
    )
    assert (
        auroc(result["probability"], test["label"])
        > auroc(fit(train)(test), test["label"]) + 0.005
    )
    loaded_model = classifier.load_model(spark, str(tmp_path / "challenger"))
    rescored_df = classifier.score(
        loaded_model, spark.read.parquet(f"{data_dir}/holdout_flights.parquet")
    )
    assert (
        align_by_flight_id(training.deduplicate_predictions(rescored_df), test)[
            "probability"
        ].tolist()
        == result["probability"].tolist()
    )


def test_challenger_handles_edge_case_rows(spark, odd_dir):
    test = brute_force.labelled(odd_dir, "holdout_flights")
    assert (
        align_by_flight_id(training.train_nonlinear_challenger(spark, odd_dir), test)[
            "probability"
        ]
        .between(0, 1)
        .all()
    )


def test_backtest_trains_on_earlier_years_only(spark, folder):
    flights = load_clean_labelled(folder).dropna(subset="flight_year")
    result = {
        row.test_year: row
        for row in experiments.backtest_by_year(spark, folder).collect()
    }
    assert sorted(result) == sorted(flights["flight_year"].unique())[1:]
    for year, row in result.items():
        train = flights[flights["flight_year"] < year]
        test = flights[flights["flight_year"] == year]
        assert (row.train_rows, row.test_rows, row.test_late) == (
            len(train),
            len(test),
            test["label"].sum(),
        )
        if len(train) >= 500:
            assert row.auroc == pytest.approx(
                auroc(fit(train)(test), test["label"]), abs=0.005
            )


def test_backtest_caches_scores_and_bounds_aggregate_output_rows(
    spark, odd_dir, measured
):
    num_years = experiments.backtest_by_year(spark, odd_dir).count()
    (auroc_df,) = measured
    assert (
        0
        < max_aggregate_output_rows(auroc_df)
        <= num_years + int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    assert "InMemoryTableScan" in physical_plan(auroc_df)


def test_learning_curve_uses_nested_samples(spark, folder, train, test):
    result = experiments.sample_size_curve(spark, folder).collect()
    assert [row.sample_pct for row in result] == [1, 10, 25, 50, 100]
    for row in result:
        sample = train[buckets(train, "sample") < 100 * row.sample_pct]
        assert (row.train_rows, row.train_late) == (len(sample), sample["label"].sum())
        if len(sample) >= 2000:
            assert row.auroc == pytest.approx(
                auroc(fit(sample)(test), test["label"]), abs=0.01
            )


def test_ablation_refits_without_each_feature(spark, folder, train, test):
    result = {
        row.left_out: row
        for row in experiments.feature_ablation(spark, folder).collect()
    }
    assert list(result) == ["none", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    for left_out, row in result.items():
        numeric, categorical = (
            [name for name in names if name != left_out]
            for names in (NUMERIC_FEATURES, CATEGORICAL_FEATURES)
        )
        assert row.auroc == pytest.approx(
            auroc(fit(train, numeric, categorical)(test), test["label"]), abs=0.005
        )
        assert (row.test_rows, row.auroc_drop) == (
            len(test),
            result["none"].auroc - row.auroc,
        )


@pytest.mark.parametrize("rows", [2_000, 3_000])
def test_ablation_approximates_reference_fits_on_small_samples_with_unseen_categories(
    spark, data_dir, rows
):
    train, test = (
        brute_force.labelled(data_dir, name)
        for name in ("labelled_flights", "holdout_flights")
    )
    train = train.head(rows)
    assert not test["origin"].isin(train["origin"]).all()
    for row in run_feature_ablation(
        spark.createDataFrame(train), spark.createDataFrame(test)
    ).collect():
        numeric, categorical = (
            [name for name in names if name != row.left_out]
            for names in (NUMERIC_FEATURES, CATEGORICAL_FEATURES)
        )
        assert row.auroc == pytest.approx(
            auroc(fit(train, numeric, categorical)(test), test["label"]), abs=0.01
        )


def test_penalty_is_selected_by_cross_validated_auroc(spark, folder, train):
    result = experiments.tune_penalty(spark, folder).collect()
    folds = buckets(train, "fold") % 3
    for row in result:
        fold_fits = [
            (fit(train[folds != fold], penalty=row.penalty), train[folds == fold])
            for fold in range(3)
        ]
        held_out = [
            (model(validation), validation["label"]) for model, validation in fold_fits
        ]
        assert row.mean_log_loss == pytest.approx(
            np.mean([log_loss(*scored_fold) for scored_fold in held_out]), abs=1e-6
        )
        assert row.mean_auroc == pytest.approx(
            np.mean([auroc(*scored_fold) for scored_fold in held_out]), abs=1e-5
        )
    assert [row.penalty for row in result] == [0.001, 0.01, 0.1, 1.0]
    assert [row for row in result if row.is_best] == [
        max(result, key=lambda row: (row.mean_auroc, row.penalty))
    ]


def test_penalty_tuning_bounds_aggregate_output_rows(spark, odd_dir, measured):
    experiments.tune_penalty(spark, odd_dir)
    (auroc_df,) = measured
    assert (
        0
        < max_aggregate_output_rows(auroc_df)
        <= 12 + int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def test_fits_one_model_per_carrier(spark, folder, train, test):
    result = {
        row.carrier_code: row
        for row in experiments.fit_per_carrier_models(spark, folder).collect()
    }
    assert set(result) == set(train["carrier_code"])
    for code, carrier_train in train.groupby("carrier_code"):
        model = fit(carrier_train, categorical=[], penalty=0.01)
        carrier_test = test[test["carrier_code"] == code]
        assert (result[code].train_rows, result[code].test_rows) == (
            len(carrier_train),
            len(carrier_test),
        )
        assert result[code].train_log_loss == pytest.approx(
            log_loss(model(carrier_train), carrier_train["label"]), abs=1e-6
        )
        assert result[code].test_log_loss == pytest.approx(
            log_loss(model(carrier_test), carrier_test["label"]), abs=1e-6
        )


def test_recalibration_finds_optimal_slope_and_shift(spark, folder, train, test):
    (row,) = experiments.recalibrate_stored_model(spark, folder).collect()
    weights = brute_force.load_latest_weights(folder)
    train, test = (
        pdf.assign(stored=brute_force.compute_margins(pdf, weights))
        for pdf in (train, test)
    )
    reference_model = fit(train, ["stored"], [])
    shift, margin_at_one = reference_model(pd.DataFrame({"stored": [0.0, 1.0]}))
    assert (row.slope, row.shift) == pytest.approx(
        (margin_at_one - shift, shift), abs=1e-6
    )
    assert row.log_loss_before == pytest.approx(
        log_loss(test["stored"].to_numpy(), test["label"])
    )
    assert row.log_loss_after == pytest.approx(
        log_loss(reference_model(test), test["label"])
    )


def make_flight(
    flight_id: int, distance: float, label: float, carrier: str = "AA"
) -> dict:
    numeric = {
        "flight_month": 1,
        "day_of_month": 1,
        "distance": distance,
        "crs_dep_time": 900.0,
    }
    categorical = {"carrier_code": carrier, "origin": "XXA"}
    return {
        "flight_id": flight_id,
        **numeric,
        **categorical,
        "arr_delay": 0.0,
        "label": label,
    }


def write_small_tables(
    tmp_path: Path, train: list[dict], test: list[dict], slope: float = 1.0
) -> str:
    weights = [{"model_version": 2, "feature": "distance", "weight": slope}]
    tables = {
        "labelled_flights": train,
        "holdout_flights": test,
        "model_weights": weights,
    }
    return write_tables(tmp_path / "data", tables)


@pytest.mark.parametrize(
    "points",
    [
        [(1, 0), (2, 0), (3, 1)],
        [(1, 1), (2, 1), (2, 0), (3, 0)],
        [(1, 0), (1, 1)],
        [(1, 1), (2, 1)],
        [],
    ],
    ids=["separable", "touching", "constant", "one_class", "no_rows"],
)
def test_recalibration_is_null_without_a_unique_optimum(spark, tmp_path, points):
    rows = [
        make_flight(flight_id, distance, label)
        for flight_id, (distance, label) in enumerate(points)
    ]
    (row,) = experiments.recalibrate_stored_model(
        spark, write_small_tables(tmp_path, rows, [make_flight(9, 0, 1)])
    ).collect()
    assert tuple(row) == (2, None, None, pytest.approx(np.log(2)), None)


def test_carrier_losses_are_null_for_single_class_or_empty_test_set(spark, tmp_path):
    train = [
        make_flight(1, 5, 1, "ONE"),
        make_flight(2, 6, 1, "ONE"),
        make_flight(3, 5, 0, "FLAT"),
        make_flight(4, 5, 1, "FLAT"),
    ]
    folder = write_small_tables(
        tmp_path, train, [make_flight(5, 5, 0, "ONE"), make_flight(6, 5, 0, "NEW")]
    )
    assert sorted(
        map(tuple, experiments.fit_per_carrier_models(spark, folder).collect())
    ) == [
        ("FLAT", 2, 0, pytest.approx(np.log(2)), None),
        ("ONE", 2, 1, None, None),
    ]


def test_single_class_yields_saturated_probabilities_and_null_auroc(spark, tmp_path):
    on_time_flights = [make_flight(i, i, 0) for i in range(30)]
    folder = write_small_tables(
        tmp_path, on_time_flights, [make_flight(90, 1, 0), make_flight(91, 2, 1)]
    )
    assert (
        max(
            row.probability
            for row in training.fit_converged_classifier(spark, folder).collect()
        )
        < 1e-6
    )
    assert np.isfinite(
        [row.weight for row in training.export_model_weights(spark, folder).collect()]
    ).all()
    assert {
        row.auroc for row in experiments.sample_size_curve(spark, folder).collect()
    } == {None}
    assert {row[1:] for row in experiments.tune_penalty(spark, folder).collect()} == {
        (None, None, False)
    }


def test_classifier_converges_to_limiting_probabilities_on_quasi_separable_data(
    spark, tmp_path
):
    points = [(1, 0), (2, 0), (3, 0), (3, 1), (3, 1), (3, 1), (4, 1)]
    rows = [
        make_flight(flight_id, distance, label)
        for flight_id, (distance, label) in enumerate(points)
    ]
    result = sorted(
        training.fit_converged_classifier(
            spark, write_small_tables(tmp_path, rows, [])
        ).collect()
    )
    assert [row.probability for row in result] == pytest.approx(
        [0, 0, 0.75, 0.75, 0.75, 0.75, 1], abs=1e-3
    )


@pytest.mark.parametrize(
    "job",
    [
        stages.train_delay_model,
        training.fit_ridge_classifier,
        training.export_model_weights,
    ],
)
def test_training_raises_on_empty_input(spark, empty_dir, job):
    with pytest.raises(classifier.NoTrainingRowsError):
        job(spark, empty_dir)


def test_experiments_return_no_metrics_on_empty_input(spark, empty_dir):
    assert experiments.backtest_by_year(spark, empty_dir).collect() == []
    assert experiments.fit_per_carrier_models(spark, empty_dir).collect() == []
    assert {
        row[1:] for row in experiments.sample_size_curve(spark, empty_dir).collect()
    } == {(0, 0, None)}


def test_better_candidate_is_promoted_only_once(spark, tmp_path):
    tables = odd_tables.build()
    baseline_weights = [
        row for row in tables["model_weights"] if row["model_version"] <= 4
    ]
    folder = write_tables(
        tmp_path / "data", tables | {"model_weights": baseline_weights}
    )
    output_dir = tmp_path / "out"
    train, test = (
        brute_force.labelled(folder, name)
        for name in ("labelled_flights", "holdout_flights")
    )

    (first_run,) = training.retrain_and_promote(spark, folder, output_dir).collect()
    assert (
        first_run.incumbent_version,
        first_run.promoted,
        first_run.current_version,
    ) == (4, True, 5)
    incumbent_margins = brute_force.compute_margins(
        test, brute_force.load_latest_weights(folder)
    )
    assert first_run.incumbent_auroc == pytest.approx(
        auroc(incumbent_margins, test["label"])
    )
    assert first_run.candidate_auroc == pytest.approx(
        auroc(fit(train)(test), test["label"]), abs=0.02
    )
    model_store = pd.read_parquet(output_dir / "model_store")
    assert len(model_store[model_store["model_version"] <= 4]) == len(baseline_weights)
    promoted_margins = brute_force.compute_margins(
        test, model_store[model_store["model_version"] == 5]
    )
    assert auroc(promoted_margins, test["label"]) == pytest.approx(
        first_run.candidate_auroc
    )

    (second_run,) = training.retrain_and_promote(spark, folder, output_dir).collect()
    assert (
        second_run.incumbent_version,
        second_run.promoted,
        second_run.current_version,
    ) == (5, False, 5)
    assert len(pd.read_parquet(output_dir / "model_store")) == len(model_store)
