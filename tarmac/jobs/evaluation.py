"""Jobs that evaluate the stored models on the holdout set."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.jobs.inputs import load_clean, load_current_model, load_scored_holdout
from tarmac.models.store import load_all_versions
from tarmac.operators.roc import auroc_interval, roc_points
from tarmac.plans import evaluation
from tarmac.sources.catalog import load


def gate_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the release quality gate to every stored model version. A failing version does not stop the job."""
    models = load_all_versions(load(spark, data_dir, "model_weights"))
    return evaluation.quality_gate_per_model(
        models, load(spark, data_dir, "holdout_flights")
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model versions on loss and accuracy, and count predictions that differ from the previous version."""
    models = load_all_versions(load(spark, data_dir, "model_weights"))
    return evaluation.compare_models(models, load(spark, data_dir, "holdout_flights"))


def auroc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's AUROC per carrier and per origin airport to find underperforming segments."""
    return evaluation.segment_auroc(load_scored_holdout(spark, data_dir))


def auroc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for the current model's AUROC to check whether it is better than chance."""
    model = load_current_model(spark, data_dir)
    interval_df = auroc_interval(model.score(load(spark, data_dir, "holdout_flights")))
    return interval_df.select(model.literal(model.names[0]), "*")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's ROC and precision-recall curves, with one point per distinct margin."""
    return roc_points(load_scored_holdout(spark, data_dir))


def decision_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix at thresholds from 5% to 95%, since 50% yields very few positive predictions."""
    return evaluation.confusion_by_cut_off(load_scored_holdout(spark, data_dir))


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed late rates by risk decile."""
    return evaluation.calibration(load_scored_holdout(spark, data_dir))


def single_feature_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUROC of individual columns as a model baseline and a check for target leakage."""
    return evaluation.column_baselines(load_clean(spark, data_dir))


def recent_history_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUROC of rolling carrier and airport late rates to assess them as candidate features."""
    return evaluation.history_baselines(load_clean(spark, data_dir))
