"""Tests for feature encoding, multi-model training, online updates and the model store."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, posexplode, size

from tarmac.models import classifier, fitting, passes, store
from tarmac.models.features import FLIGHT_FEATURES, Features, Vocabulary
from tarmac.models.fitting import ModelSpec, fit_model, fit_models
from tarmac.models.linear import WEIGHT_COLUMNS
from tarmac.models.online import update_model
from tarmac.sources.catalog import load
from tarmac.workspace import create_local_dataframe
from tests import brute_force
from tests.support import assert_tables_equal, rows_of


def test_vocabulary_ranks_by_frequency_then_by_code_point(spark):
    train = create_local_dataframe(
        spark, [("z",), ("z",), ("b",), ("a",), (None,)], "code string"
    )
    vocabulary = Vocabulary.learn(train, Features((), ("code",)))
    assert rows_of(vocabulary.table().drop("feature")) == [
        (0, "z", 2),
        (1, "a", 1),
        (2, "b", 1),
        (3, None, 0),
    ]
    indexed = vocabulary.index(
        create_local_dataframe(spark, [("b",), ("new",), (None,)], "code string")
    )
    assert rows_of(indexed) == [(None, 3), ("b", 2), ("new", 3)]
    assert vocabulary.width("code") == 4


def test_vocabulary_vectors_match_classifier_pipeline(spark, odd_dir):
    train = load(spark, odd_dir, "labelled_flights")
    test = load(spark, odd_dir, "holdout_flights").distinct()
    stages = classifier.encoding_stages(
        FLIGHT_FEATURES.numeric, {name: name for name in FLIGHT_FEATURES.categorical}
    )
    vectors = (
        Pipeline(stages=stages)
        .fit(train)
        .transform(test)
        .withColumn("vector", vector_to_array("features"))
    )
    entry = posexplode("vector").alias("slot", "slot_value")
    width = size("vector").alias("width")
    expected = vectors.select("flight_id", entry, width).where("slot_value != 0")
    assert_tables_equal(
        Vocabulary.learn(train, FLIGHT_FEATURES).vector_entries(test, "flight_id"),
        expected,
    )


def test_scorable_excludes_only_null_and_nan_features(spark):
    values = [(1.0, 0.0), (None, 0.0), (math.nan, 0.0), (math.inf, 0.0), (2.0, None)]
    df = create_local_dataframe(spark, values, "x double, label double")
    assert [row.x for row in Features(("x",)).scorable(df).collect()] == [
        1.0,
        math.inf,
        2.0,
    ]
    assert [row.x for row in Features(("x",)).trainable(df).collect()] == [1.0]


def test_weights_table_scores_match_classifier(spark, odd_dir, tmp_path):
    model = classifier.fit_classifier(load(spark, odd_dir, "labelled_flights"))
    store.register(classifier.weights_table(spark, model), str(tmp_path))
    test = load(spark, odd_dir, "holdout_flights")
    columns = ["flight_id", "margin", "probability", "prediction"]
    stored_model = store.current_version(store.read_store(spark, str(tmp_path)))
    assert_tables_equal(
        stored_model.score(test).select(*columns),
        classifier.score(model, test).select(*columns),
    )


def test_single_categorical_feature_predicts_late_rate_per_category(spark):
    df = create_local_dataframe(
        spark,
        [("a", 1.0), *[("a", 0.0)] * 3, *[("", 1.0)] * 2, ("", 0.0)],
        "code string, label double",
    )
    model = classifier.fit_classifier(
        df, Features((), ("code",)), maxIter=100, tol=1e-12
    )
    probabilities = dict(
        classifier.score(model, df).select("code", "probability").collect()
    )
    assert probabilities == pytest.approx({"a": 1 / 4, "": 2 / 3})


def test_all_null_categorical_feature_gets_no_weight(spark):
    df = create_local_dataframe(
        spark,
        [("none", None, 1.0), ("b", None, 0.0)],
        "code string, unknown string, label double",
    )
    weights = classifier.list_weights(
        classifier.fit_classifier(df, Features((), ("unknown", "code")))
    )
    assert [weight[:2] for weight in weights] == [
        ("intercept", None),
        ("code", "b"),
        ("code", "none"),
    ]


def fit_three_ways(train, test):
    def build_specs(months):
        return {
            0: ModelSpec(months, 0.01),
            1: ModelSpec(months[1:], 0.5, without="origin"),
            2: ModelSpec([]),
        }

    fitted = fit_models(train, FLIGHT_FEATURES, build_specs, col("flight_month"))
    return (
        fitted.training,
        fitted.models.score(test)
        .orderBy("model", "flight_id")
        .toPandas()["probability"],
    )


def test_fit_is_unchanged_with_weight_broadcast_disabled(spark, odd_dir, monkeypatch):
    train = load(spark, odd_dir, "labelled_flights").repartition(5)
    test = load(spark, odd_dir, "holdout_flights")
    expected_training, expected_probabilities = fit_three_ways(train, test)
    monkeypatch.setattr("tarmac.operators.lookup.BROADCAST_LIMIT_BYTES", 0)
    training, probabilities = fit_three_ways(train, test)
    assert training == expected_training
    assert training[2].rows == 0
    np.testing.assert_allclose(probabilities, expected_probabilities, atol=1e-6)


def test_fit_with_two_high_cardinality_features_satisfies_optimality_conditions(spark):
    category_exprs = [
        "cast(id % 6000 AS string) AS a",
        "cast(pmod(hash(id), 5000) AS string) AS b",
    ]
    df = spark.range(90_000).selectExpr(
        *category_exprs,
        "double(id % 7) AS x",
        "double(pmod(hash(id, 1), 3) = 0) AS label",
    )
    model = fit_model(df, Features(("x",), ("a", "b")), penalty=0.05)
    scored = model.score(df).toPandas()
    weights = model.weights().toPandas()
    for name in "ab":
        residuals = (scored["probability"] - scored["label"]).groupby(scored[name])
        share = residuals.size() / len(scored)
        coefs = weights[weights["feature"] == name].set_index("category")["weight"]
        penalty_gradient = (
            0.05 * len(scored) ** 2 / (len(scored) - 1) * share * (1 - share) * coefs
        )
        np.testing.assert_allclose(residuals.sum() + penalty_gradient, 0, atol=1e-6)


def test_pooling_rare_cells_bounds_aggregate_size_and_preserves_optimum(
    spark, monkeypatch
):
    aggregates = []
    original_aggregate = passes.TrainingRows._aggregate

    def record_aggregate(*args):
        aggregates.append(original_aggregate(*args))
        return aggregates[-1]

    monkeypatch.setattr(passes.TrainingRows, "_aggregate", record_aggregate)
    monkeypatch.setattr(passes, "CELLS_PER_WEIGHT", 2)
    category_exprs = [
        "cast(id % 40 AS string) AS a",
        "cast(pmod(hash(id), 40) AS string) AS b",
    ]
    label_expr = "double(pmod(hash(id, 1), 100) < 10 + id % 40 + id % 7) AS label"
    df = spark.range(12_000).selectExpr(
        *category_exprs, "double(id % 7) AS x", label_expr
    )
    scored = fit_model(df, Features(("x",), ("a", "b"))).score(df).toPandas()
    np.testing.assert_allclose(
        scored["margin"], brute_force.fit(scored, ["x"], ["a", "b"])(scored), atol=1e-4
    )
    assert (
        max(sums.num_rows for sums in aggregates)
        <= 3 * 82
        < 1_500
        < len(scored.groupby(["a", "b"]))
    )


def test_fits_thousands_of_models_in_shared_passes(spark):
    df = spark.range(20_000).selectExpr(
        "id div 10 AS code", "double(id % 10 <= id div 10 % 9) AS label"
    )
    fitted = fit_models(
        df,
        Features(()),
        lambda codes: {code: ModelSpec([code]) for code in codes},
        col("code"),
    )
    late_rates = [
        1 / (1 + math.exp(-summary.scalars[0]))
        for summary in fitted.models.summaries.values()
    ]
    assert late_rates == pytest.approx(
        [(code % 9 + 1) / 10 for code in range(2_000)], abs=1e-6
    )


@pytest.mark.parametrize("outlier", [1e5, 1e9])
def test_fit_converges_on_separable_data_with_extreme_outlier(spark, outlier):
    points = [(float(x), float(x > 50)) for x in range(100)] + [(outlier, 1.0)]
    df = create_local_dataframe(spark, points, "x double, label double")
    scored = fit_model(df, Features(("x",))).score(df).toPandas()
    np.testing.assert_allclose(scored["probability"], scored["label"], atol=1e-3)


def test_fit_raises_when_not_converged(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_PASSES", 1)
    with pytest.raises(fitting.NotConvergedError):
        fit_model(load(spark, odd_dir, "labelled_flights"), FLIGHT_FEATURES)


def test_fit_tolerates_cache_eviction_between_passes(spark, odd_dir, monkeypatch):
    train = load(spark, odd_dir, "labelled_flights")
    test = load(spark, odd_dir, "holdout_flights")
    _, expected = fit_three_ways(train, test)
    original_sums = passes.TrainingRows.sums

    def run_pass_and_clear_cache(*args):
        sums = original_sums(*args)
        spark.catalog.clearCache()
        return sums

    monkeypatch.setattr(passes.TrainingRows, "sums", run_pass_and_clear_cache)
    np.testing.assert_allclose(fit_three_ways(train, test)[1], expected, atol=1e-12)


def test_null_and_unseen_categories_do_not_contribute_to_margin(spark):
    rows = [
        (code, float(label))
        for code, labels in {"a": "1110", "b": "1000", None: "10"}.items()
        for label in labels
    ]
    model = fit_model(
        create_local_dataframe(spark, rows, "code string, label double"),
        Features((), ("code",)),
    )
    scored = model.score(
        create_local_dataframe(
            spark, [("a",), ("b",), (None,), ("new",)], "code string"
        )
    )
    probabilities = dict(scored.select("code", "probability").collect())
    assert probabilities == pytest.approx(
        {"a": 0.75, "b": 0.25, None: 0.5, "new": 0.5}, abs=1e-6
    )


def test_fit_with_three_categorical_features_matches_reference(spark, odd_dir):
    df = load(spark, odd_dir, "labelled_flights").withColumn(
        "month", col("flight_month").cast("string")
    )
    features = Features(
        ("crs_dep_time", "distance"), ("origin", "month", "carrier_code")
    )
    scored = fit_model(df, features, penalty=0.003).score(df).toPandas()
    expected = brute_force.fit(
        scored, features.numeric, features.categorical, penalty=0.003
    )(scored)
    np.testing.assert_allclose(scored["margin"], expected, atol=1e-5)


def test_online_updates_approximate_batch_fit(spark, odd_dir, tmp_path):
    df = load(spark, odd_dir, "labelled_flights").distinct()
    path = str(tmp_path)
    evidence = None
    store.register(
        create_local_dataframe(
            spark, [("intercept", None, 3.0), ("origin", "GONE", 0.5)], WEIGHT_COLUMNS
        ),
        path,
    )
    losses = []
    for batch_id in range(4):
        model = store.current_version(store.read_store(spark, path))
        update = update_model(
            model, evidence, df.where(col("flight_id") % 4 == batch_id), inertia=2.0
        )
        store.register(update.weights, path)
        evidence = update.evidence
        losses.append(update.log_loss_before)
    assert max(losses[1:]) < losses[0] / 2

    final_model = store.current_version(store.read_store(spark, path))
    assert final_model.table.where("category = 'GONE'").first().weight == 0.5
    scored = final_model.score(df).toPandas()
    optimal_loss = brute_force.log_loss(
        brute_force.fit(scored)(scored), scored["label"]
    )
    assert (
        brute_force.log_loss(scored["margin"].to_numpy(), scored["label"])
        < 1.02 * optimal_loss
    )
    assert update_model(final_model, evidence, df.limit(0)) is None


def test_store_versions_are_append_only(spark, tmp_path):
    path = str(tmp_path / "store")
    weights = [
        create_local_dataframe(spark, [("intercept", None, value)], WEIGHT_COLUMNS)
        for value in (1.0, 2.0, 3.0)
    ]
    assert store.highest_version(spark, path) is None
    assert store.register(weights[0], path) == 1
    assert store.register(weights[1], path) == 2
    assert store.register(weights[2], path, version=2) == 2
    assert rows_of(store.read_store(spark, path)) == [
        (1, "intercept", None, 1.0),
        (2, "intercept", None, 2.0),
    ]
    with pytest.raises(ValueError, match="empty"):
        store.current_version(store.read_store(spark, path).limit(0))


def test_failed_registration_leaves_store_unchanged(spark, tmp_path, monkeypatch):
    def fail_publish(*_):
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr("tarmac.files.publish", fail_publish)
        store.register(
            create_local_dataframe(spark, [("intercept", None, 1.0)], WEIGHT_COLUMNS),
            str(tmp_path),
        )
    assert (
        store.register(
            create_local_dataframe(spark, [("intercept", None, 2.0)], WEIGHT_COLUMNS),
            str(tmp_path),
        )
        == 1
    )
    assert rows_of(spark.read.parquet(str(tmp_path))) == [(1, "intercept", None, 2.0)]
