"""Experiments that train and compare multiple variants of the classifier.

Each experiment splits the labelled rows into subsets, assigns training subsets to each model, and
fits all models in shared passes over the data. One row per model is collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, lit, when

from tarmac.functions.hashing import BUCKETS
from tarmac.functions.logistic import log_loss
from tarmac.models.features import FLIGHT_FEATURES, LABEL, Features
from tarmac.models.fitting import OVERALL, FitResult, ModelSpec, fit_model, fit_models
from tarmac.models.linear import LinearModels
from tarmac.operators.reshaping import replicate_rows
from tarmac.operators.roc import auroc
from tarmac.operators.sampling import SEED, fold_number, sample_bucket
from tarmac.workspace import cached, create_local_dataframe

RIDGE_PENALTY = 0.01
CANDIDATE_PENALTIES = (0.001, 0.01, 0.1, 1.0)
SAMPLE_PERCENTS = (1, 10, 25, 50, 100)


@dataclass(frozen=True)
class _TestMetrics:
    rows: int = 0
    positives: int = 0
    auroc: float | None = None


def backtest(labelled_df: DataFrame) -> DataFrame:
    """Compute AUROC for each `flight_year` after the first, using a model trained on all earlier years."""

    def build_specs(years: Sequence[int]) -> dict[int, ModelSpec]:
        return {year: ModelSpec(years[:i]) for i, year in enumerate(years) if i > 0}

    fitted = fit_models(
        labelled_df,
        FLIGHT_FEATURES,
        build_specs,
        col("flight_year"),
        "flight_year int",
        OVERALL,
    )
    with cached(
        fitted.models.score_assigned(labelled_df).select("flight_year", "margin", LABEL)
    ) as scored_df:
        test_metrics = _compute_test_metrics(fitted, scored_df)
    results = [
        (
            year,
            fitted.training[year].rows,
            metrics.rows,
            metrics.positives,
            metrics.auroc,
        )
        for year, metrics in test_metrics.items()
    ]
    schema = "test_year int, train_rows bigint, test_rows bigint, test_late bigint, auroc double"
    return create_local_dataframe(labelled_df.sparkSession, results, schema)


def compute_learning_curve(
    train_df: DataFrame,
    test_df: DataFrame,
    percents: Sequence[int] = SAMPLE_PERCENTS,
    seed: int = SEED,
) -> DataFrame:
    """Compute the test AUROC of models trained on nested samples of increasing size."""

    def build_specs(subsets: Sequence[int]) -> dict[int, ModelSpec]:
        return {
            pct: ModelSpec([subset for subset in subsets if subset <= pct])
            for pct in percents
        }

    bucketed_df = train_df.withColumn("bucket", sample_bucket("flight_id", seed))
    sample_exprs = [
        when(col("bucket") * 100 < pct * BUCKETS, pct)
        for pct in sorted(percents)
        if pct < 100
    ]
    min_sample_pct = coalesce(*sample_exprs, lit(100))
    fitted = fit_models(
        bucketed_df, FLIGHT_FEATURES, build_specs, min_sample_pct, tolerance=OVERALL
    )
    results = [
        (pct, fitted.training[pct].rows, fitted.training[pct].positives, metrics.auroc)
        for pct, metrics in _compute_test_metrics(
            fitted, fitted.models.score(test_df)
        ).items()
    ]
    schema = "sample_pct int, train_rows bigint, train_late bigint, auroc double"
    return create_local_dataframe(train_df.sparkSession, results, schema)


def run_feature_ablation(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Compute the drop in test AUROC from removing each feature. The full model is reported as 'none'."""
    ablated_features = ("none", *FLIGHT_FEATURES.columns)

    def build_specs(subsets: Sequence[int]) -> dict[int, ModelSpec]:
        return {
            model_id: ModelSpec(subsets, without=name)
            for model_id, name in enumerate(ablated_features)
        }

    fitted = fit_models(train_df, FLIGHT_FEATURES, build_specs)
    test_metrics = _compute_test_metrics(fitted, fitted.models.score(test_df))
    full_auroc = test_metrics[0].auroc
    results = [
        (
            ablated_features[model_id],
            metrics.rows,
            metrics.auroc,
            None if full_auroc is None else full_auroc - metrics.auroc,
        )
        for model_id, metrics in test_metrics.items()
    ]
    schema = "left_out string, test_rows bigint, auroc double, auroc_drop double"
    return create_local_dataframe(train_df.sparkSession, results, schema)


def cross_validate(
    labelled_df: DataFrame,
    penalties: Sequence[float] = CANDIDATE_PENALTIES,
    num_folds: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Run k-fold cross-validation and return the mean held-out log loss and AUROC for each penalty.

    `is_best` marks the highest mean AUROC, with ties going to the larger penalty. A mean is null if
    the metric is missing for any fold.
    """
    # The model id for a given penalty and held-out fold is id_offsets[penalty] + fold.
    id_offsets = {penalty: i * num_folds for i, penalty in enumerate(penalties)}

    def build_specs(subsets: Sequence[int]) -> dict[int, ModelSpec]:
        return {
            id_offsets[penalty]
            + fold: ModelSpec([subset for subset in subsets if subset != fold], penalty)
            for penalty in penalties
            for fold in range(num_folds)
        }

    folds_df = labelled_df.withColumn("fold", fold_number("flight_id", num_folds, seed))
    fitted = fit_models(folds_df, FLIGHT_FEATURES, build_specs, col("fold"))
    held_out_df = replicate_rows(
        folds_df, "first", id_offsets.values(), "int"
    ).withColumn("model", col("first") + col("fold"))
    with cached(
        fitted.models.score_assigned(held_out_df).select("model", "margin", LABEL)
    ) as scored_df:
        test_metrics = _compute_test_metrics(fitted, scored_df)
        losses = dict(scored_df.groupBy("model").agg(avg(_log_loss_column())).collect())

    mean_metrics = []
    for penalty in penalties:
        model_ids = range(id_offsets[penalty], id_offsets[penalty] + num_folds)
        fold_losses = [
            losses.get(model_id) if fitted.training[model_id].has_both_classes else None
            for model_id in model_ids
        ]
        mean_metrics.append(
            (
                float(penalty),
                _mean_or_none(fold_losses),
                _mean_or_none([test_metrics[model_id].auroc for model_id in model_ids]),
            )
        )
    best = max(
        ((auc, penalty) for penalty, _, auc in mean_metrics if auc is not None),
        default=None,
    )
    results = [
        (penalty, loss, auc, (auc, penalty) == best)
        for penalty, loss, auc in mean_metrics
    ]
    schema = "penalty double, mean_log_loss double, mean_auroc double, is_best boolean"
    return create_local_dataframe(labelled_df.sparkSession, results, schema)


def evaluate_group_models(
    train_df: DataFrame, test_df: DataFrame, group: str, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Fit a regularised model per group on the numeric features and return its train and test log loss.

    Losses are null for a group with only one class in training. A group's rows are never shuffled to a
    single partition, so a heavily skewed group is fitted as quickly as the rest.
    """

    def build_specs(groups: Sequence[Any]) -> dict[Any, ModelSpec]:
        return {name: ModelSpec([name], penalty) for name in groups}

    features = Features(FLIGHT_FEATURES.numeric)
    models = fit_models(
        train_df,
        features,
        build_specs,
        col(group),
        f"`{group}` {dict(train_df.dtypes)[group]}",
    ).models

    columns = [group, *features.columns, LABEL]
    is_train = col("trains")
    trainable_df = features.trainable(train_df).select(
        *columns, lit(True).alias("trains")
    )
    combined_df = trainable_df.union(test_df.select(*columns, lit(False)))
    train_rows = count_if(is_train)
    has_both_classes = count_if(is_train & (col(LABEL) == 1)).between(1, train_rows - 1)
    return (
        models.score_assigned(combined_df)
        .filter(col("margin").isNotNull())
        .groupBy(group)
        .agg(
            train_rows.alias("train_rows"),
            count_if(~is_train).alias("test_rows"),
            when(has_both_classes, avg(when(is_train, _log_loss_column()))).alias(
                "train_log_loss"
            ),
            when(has_both_classes, avg(when(~is_train, _log_loss_column()))).alias(
                "test_log_loss"
            ),
        )
    )


def evaluate_recalibration(
    model: LinearModels, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Fit Platt scaling on `train_df` and return its `slope` and `shift`, with test log loss before and after.

    The coefficients and recalibrated loss are null unless the two classes' margins overlap, because
    the optimal slope is otherwise infinite or not unique.
    """
    scored_df = model.score(train_df)
    margin = col("margin")
    is_positive = col(LABEL) == 1
    pos_margin = when(is_positive, margin)
    neg_margin = when(~is_positive, margin)
    has_overlap = (F.min(pos_margin) < F.max(neg_margin)) & (
        F.min(neg_margin) < F.max(pos_margin)
    )
    coefficients = (None, None)
    if scored_df.agg(has_overlap).collect()[0][0]:
        coefficients = fit_model(scored_df, Features(("margin",))).summaries[0].scalars
    shift, slope = (lit(value).cast("double") for value in coefficients)
    return model.score(test_df).agg(
        model.literal(model.names[0]),
        slope.alias("slope"),
        shift.alias("shift"),
        avg(_log_loss_column()).alias("log_loss_before"),
        avg(log_loss(slope * margin + shift, is_positive)).alias("log_loss_after"),
    )


def _compute_test_metrics(
    fitted: FitResult, scored_df: DataFrame
) -> dict[Any, _TestMetrics]:
    """Return test counts and AUROC for each requested model. AUROC is None if its training data lacked a class."""
    test_metrics = dict.fromkeys(fitted.training, _TestMetrics())
    for name, positives, negatives, auc in auroc(
        scored_df, [fitted.models.key]
    ).collect():
        test_metrics[name] = _TestMetrics(
            positives + negatives,
            positives,
            auc if fitted.training[name].has_both_classes else None,
        )
    return test_metrics


def _log_loss_column() -> Column:
    return log_loss(col("margin"), col(LABEL) == 1)


def _mean_or_none(values: Sequence[float | None]) -> float | None:
    return None if None in values else fmean(values)
