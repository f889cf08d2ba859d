"""Training experiments for the classifier. These jobs fit multiple models but do not save them."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.jobs.inputs import load_clean, load_current_model
from tarmac.plans import experiments
from tarmac.plans.cleaning import model_inputs
from tarmac.sources.catalog import load


def _load_train_and_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "labelled_flights"), load(
        spark, data_dir, "holdout_flights"
    )


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the classifier to simulate production use: train on all prior years and evaluate on the next."""
    return experiments.backtest(
        model_inputs(load_clean(spark, data_dir), ["flight_year"])
    )


def sample_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the learning curve (test AUROC by training sample size) to check whether a 10% sample is enough."""
    return experiments.compute_learning_curve(*_load_train_and_test(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's contribution by refitting the classifier without it."""
    return experiments.run_feature_ablation(*_load_train_and_test(spark, data_dir))


def tune_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the classifier's regularisation penalty with 3-fold cross-validation."""
    return experiments.cross_validate(load(spark, data_dir, "labelled_flights"))


def fit_per_carrier_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small model per carrier to measure how well schedule features alone predict its delays."""
    return experiments.evaluate_group_models(
        *_load_train_and_test(spark, data_dir), group="carrier_code"
    )


def recalibrate_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate the current model's probabilities by refitting only its margin's scale and offset (Platt scaling)."""
    return experiments.evaluate_recalibration(
        load_current_model(spark, data_dir), *_load_train_and_test(spark, data_dir)
    )
