"""Fit many logistic regressions to convergence in a few shared passes over the data.

Cross-validation, backtests and per-carrier models need dozens of fits. MLlib runs one at a time,
each with tens to hundreds of passes. Here every pass takes a Newton step for all models at once,
and all converge in five to ten passes. The objective matches MLlib's, so the results are the same.
The same solver is used at every scale, and a fit either converges or raises an error.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tarmac.models.classifier import NoTrainingRowsError
from tarmac.models.features import Features
from tarmac.models.linear import INTERCEPT, LinearModels, Weight
from tarmac.models.newton import (
    Curvature,
    NewtonOptimiser,
    WeightLayout,
    PassStatistics,
)
from tarmac.models.passes import TrainingRows, training_rows

# Far more than any fit has needed. A fit that has not converged by then raises an error.
MAX_PASSES = 500

# A weight that saturates the predicted probability to within 1e-9 of 0 or 1.
_CERTAIN = 21.0

# A variance below this fraction of the mean square is numerical noise, so the feature is treated as constant.
_LEAST_VARIANCE = 1e-12


class NotConvergedError(RuntimeError):
    """Raised when a fit does not converge to its tolerance. No weights are returned."""


@dataclass(frozen=True)
class Tolerance:
    """Convergence threshold on the decrease in total log loss: `total` plus `per_row` times the row count."""

    total: float
    per_row: float = 0.0

    def at(self, n_rows: int) -> float:
        return self.total + self.per_row * n_rows


# Tight enough for every row's probability to converge, regardless of row count.
EXACT = Tolerance(total=1e-6)
# Tight enough for aggregate metrics such as AUROC, and saves a few passes.
OVERALL = Tolerance(total=1e-4, per_row=1e-5)


@dataclass(frozen=True)
class ModelSpec:
    """A model to fit: its training subsets (`parts`), L2 penalty and an optional feature to exclude.

    Its weights minimise mean log loss plus `penalty` / 2 times the sum of their squares, each
    weight scaled by its feature's sample standard deviation. The intercept is not penalised, and
    a constant feature gets weight 0.
    """

    parts: Collection[Any]
    penalty: float = 0.0
    without: str | None = None


# Maps the sorted distinct `part` values in the data to model specs, keyed by model name.
Plan = Callable[[Sequence[Any]], Mapping[Any, ModelSpec]]


@dataclass(frozen=True)
class TrainingSet:
    rows: int
    positives: int

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.positives < self.rows


@dataclass(frozen=True)
class FitResult:
    """Fitted models and their training set counts. A model with no training rows appears only in `training`."""

    models: LinearModels
    training: Mapping[Any, TrainingSet]


def fit_models(
    df: DataFrame,
    features: Features,
    plan: Plan,
    part: Column | None = None,
    key: str = "model int",
    tolerance: Tolerance = EXACT,
) -> FitResult:
    """Fit the models specified by `plan`.

    `part` splits the rows into subsets, for example by fold, year or carrier; the default is one subset.
    `key` is the name and type of the column that will hold the model names.
    """
    part = lit(0) if part is None else part
    with training_rows(df, features, part) as data:
        layout = WeightLayout((INTERCEPT, *features.numeric), data.categories)
        weights, training_sets = _fit_model_batch(
            data, layout, plan(data.parts), tolerance
        )
    return FitResult(
        LinearModels.from_weights(df.sparkSession, weights, key, features),
        training_sets,
    )


def fit_model(
    df: DataFrame,
    features: Features,
    penalty: float = 0.0,
    tolerance: Tolerance = EXACT,
) -> LinearModels:
    """Fit a single model on all rows, scanning the input only once."""
    models = fit_models(
        df, features, lambda parts: {0: ModelSpec(parts, penalty)}, tolerance=tolerance
    ).models
    if not models.names:
        raise NoTrainingRowsError
    return models


def run_optimisers(
    data: TrainingRows,
    layout: WeightLayout,
    optimisers: Mapping[Any, NewtonOptimiser],
    parts: Mapping[Any, Collection],
) -> None:
    """Run passes over the data until every model has converged, skipping those that already have."""
    for n_passes in count():
        active_models = {
            name: (optimiser.weights, parts[name])
            for name, optimiser in optimisers.items()
            if not optimiser.done
        }
        if not active_models:
            return
        if n_passes == MAX_PASSES:
            raise NotConvergedError(
                f"the models {list(active_models)} have not converged after {MAX_PASSES} passes"
            )
        for name, stats in data.sums(layout, active_models).items():
            optimisers[name].advance(stats)


def named_weights(layout: WeightLayout, weights: np.ndarray) -> list[Weight]:
    entries = zip(layout.names, weights.tolist(), layout.weighted, strict=True)
    return [(*name, weight) for name, weight, is_weighted in entries if is_weighted]


def _fit_model_batch(
    data: TrainingRows,
    layout: WeightLayout,
    specs: Mapping[Any, ModelSpec],
    tolerance: Tolerance,
) -> tuple[dict[Any, list[Weight]], dict[Any, TrainingSet]]:
    # Models that train on the same subsets share their initial statistics, so compute them only once.
    parts = {name: tuple(spec.parts) for name, spec in specs.items()}
    stats_by_parts = data.sums(
        layout,
        {
            model_parts: (np.zeros(layout.size), model_parts)
            for model_parts in parts.values()
        },
    )
    initial_stats = {
        name: stats_by_parts[model_parts] for name, model_parts in parts.items()
    }
    training_sets, optimisers = {}, {}
    for name, stats in initial_stats.items():
        training_sets[name] = TrainingSet(
            stats.rows, positives=round(stats.rows / 2 - stats.gradient[0])
        )
        if stats.rows:
            optimisers[name] = _init_optimiser(
                layout, specs[name], stats, training_sets[name], tolerance
            )
    run_optimisers(data, layout, optimisers, parts)

    weights = {}
    for name, optimiser in optimisers.items():
        counts = 4 * initial_stats[name].curvature.diagonal()
        final_weights = (
            optimiser.weights
            if specs[name].penalty
            else layout.centred(optimiser.weights, counts)
        )
        weights[name] = named_weights(layout, final_weights)
    return weights, training_sets


def _init_optimiser(
    layout: WeightLayout,
    spec: ModelSpec,
    initial_stats: PassStatistics,
    training_set: TrainingSet,
    tolerance: Tolerance,
) -> NewtonOptimiser:
    """Initialise a model's optimiser from the statistics at zero weights and take the first step.

    Every predicted probability is 0.5 at zero weights, so these statistics give the features' raw moments.
    """
    sums = 4 * initial_stats.curvature.with_intercept()
    sum_squares = 4 * initial_stats.curvature.diagonal()
    squared_deviations = sum_squares - sums**2 / training_set.rows
    has_variance = squared_deviations > _LEAST_VARIANCE * sum_squares
    trainable_mask = (
        has_variance
        & layout.weighted
        & (~layout.of(spec.without) if spec.without else True)
    )
    trainable_mask[0] = True
    variances = np.where(has_variance, squared_deviations, 0.0) / max(
        training_set.rows - 1, 1
    )
    penalty = Curvature.of_ridge(layout, training_set.rows * spec.penalty * variances)
    optimiser = NewtonOptimiser(
        np.zeros(layout.size), penalty, trainable_mask, tolerance.at(training_set.rows)
    )

    if not training_set.has_both_classes:
        optimiser.weights[0], optimiser.done = (
            _CERTAIN if training_set.positives else -_CERTAIN
        ), True
        return optimiser
    optimiser.advance(initial_stats)
    if spec.penalty == 0:
        # The weight of a single-class category diverges by about 1 per pass, so saturate it up front.
        is_single_class = (
            trainable_mask
            & (np.arange(layout.size) >= layout.scalars)
            & (2 * np.abs(initial_stats.gradient) == sums)
        )
        optimiser.weights[is_single_class] = -_CERTAIN * np.sign(
            initial_stats.gradient[is_single_class]
        )
    return optimiser
