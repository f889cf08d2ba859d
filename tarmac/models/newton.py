"""Newton's method for logistic regression on numeric and one-hot encoded features.

The solver uses statistics that Spark aggregates per cell: a distinct combination of categories in the data.
The Hessian is never materialised, so memory and time are linear in the cell count and independent of the row count.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# A feature's one-hot columns are collinear with the intercept, which makes the Hessian singular. A small
# damping term keeps the system solvable without changing the optimum.
_DAMPING = 1e-9

# Relative tolerance for comparing losses, since floating-point sums vary with summation order.
_LOSS_NOISE = 1e-10

# A linear solve stops once its residual norm falls to this fraction of the initial norm.
_RESIDUAL = 1e-10


class WeightLayout:
    """The mapping from features and categories to slots in a model's weight vector.

    The scalars (the intercept and the numeric features) come first, followed by one block per
    categorical feature. Each block starts with a slot for null, whose weight is fixed at 0.
    """

    def __init__(
        self, scalar_names: Sequence[str], categories: Mapping[str, Collection[str]]
    ):
        self.categorical = list(categories)
        self.names = [(name, None) for name in scalar_names]
        self.names += [
            (name, value)
            for name, values in categories.items()
            for value in (None, *sorted(values))
        ]
        self.slots = {name: slot for slot, name in enumerate(self.names)}
        self.scalars, self.size = len(scalar_names), len(self.names)
        self.weighted = np.array(
            [
                slot < self.scalars or name[1] is not None
                for slot, name in enumerate(self.names)
            ]
        )

    def of(self, feature: str) -> np.ndarray:
        """Return a boolean mask of the feature's slots."""
        return np.array([name == feature for name, _ in self.names])

    def centred(self, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Centre each feature's category weights on their row-weighted median, adding the shift to the intercept.

        Without regularisation, any such shift fits the training data equally well, but it determines how
        unseen categories are scored. The median scores them like a typical category. The mean is unsuitable
        because the weight of a single-class category is unbounded.
        """
        weights = weights.copy()
        for feature in self.categorical:
            if counts[self.slots[feature, None]] == 0:
                is_observed = self.of(feature) & (counts > 0)
                shift = np.quantile(
                    weights[is_observed],
                    0.5,
                    weights=counts[is_observed],
                    method="inverted_cdf",
                )
                weights[is_observed] -= shift
                weights[0] += shift
        return weights


def scatter_cell_sums(
    slots: np.ndarray, cell_sums: np.ndarray, size: int
) -> np.ndarray:
    """Scatter-add per-cell weighted sums of the scalars into one weighted sum per layout slot."""
    totals = np.bincount(
        slots.ravel(), np.repeat(cell_sums[:, 0], slots.shape[1]), size
    ).astype(float)
    totals[: cell_sums.shape[1]] = cell_sums.sum(axis=0)
    return totals


@dataclass(frozen=True)
class Curvature:
    """An implicit Hessian: the diagonal `ridge` term plus each cell's weighted second moments of the scalars.

    `slots` has shape (cells, categorical features) and `moments` has shape (cells, scalars, scalars).
    """

    slots: np.ndarray
    moments: np.ndarray
    ridge: np.ndarray

    @classmethod
    def of_ridge(cls, layout: WeightLayout, ridge: np.ndarray) -> "Curvature":
        return cls(
            np.zeros((0, len(layout.categorical)), int),
            np.zeros((0, layout.scalars, layout.scalars)),
            ridge,
        )

    def __add__(self, other: "Curvature") -> "Curvature":
        slots = np.concatenate([self.slots, other.slots])
        moments = np.concatenate([self.moments, other.moments])
        return Curvature(slots, moments, self.ridge + other.ridge)

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        scalar_block, cross_block, slots = self._blocks
        scalars = vector[: len(scalar_block)]
        cell_sums = vector[slots].sum(axis=0)
        product = self.ridge * vector
        cell_products = scalars @ cross_block + cross_block[0] * cell_sums
        product[: len(scalar_block)] += scalar_block @ scalars + cross_block @ cell_sums
        for feature_slots in slots:
            product += np.bincount(feature_slots, cell_products, len(vector))
        return product

    @cached_property
    def _blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The scalar moments summed over cells, then the intercept moments and slots with one column per cell."""
        return (
            self.moments.sum(axis=0),
            self.moments[:, 0].T.copy(),
            self.slots.T.copy(),
        )

    def with_intercept(self) -> np.ndarray:
        """Return the Hessian's intercept column, excluding the ridge term."""
        return scatter_cell_sums(self.slots, self.moments[:, 0], len(self.ridge))

    def diagonal(self) -> np.ndarray:
        return (
            scatter_cell_sums(
                self.slots, self.moments.diagonal(axis1=1, axis2=2), len(self.ridge)
            )
            + self.ridge
        )

    def solve(self, rhs: np.ndarray, trainable_mask: np.ndarray) -> np.ndarray:
        """Solve H x = `rhs` for the trainable slots by Jacobi-preconditioned conjugate gradients; the rest are 0."""
        diagonal = self.diagonal()
        active_mask = trainable_mask & (diagonal > 0)
        scale = active_mask / np.sqrt(np.where(active_mask, diagonal, 1.0))
        residual = scale * rhs
        solution = np.zeros(len(rhs))
        direction = residual
        residual_sq = residual @ residual
        threshold = _RESIDUAL**2 * residual_sq
        for _ in range(10 * np.count_nonzero(active_mask)):
            if residual_sq <= threshold:
                break
            hessian_product = (
                scale * (self @ (scale * direction)) + _DAMPING * direction
            )
            step_size = residual_sq / (direction @ hessian_product)
            solution = solution + step_size * direction
            residual = residual - step_size * hessian_product
            prev_residual_sq = residual_sq
            residual_sq = residual @ residual
            direction = residual + residual_sq / prev_residual_sq * direction
        return scale * solution


@dataclass(frozen=True)
class PassStatistics:
    """The row count, loss, gradient and Hessian from one pass over a model's data at its current weights."""

    rows: int
    loss: float
    gradient: np.ndarray
    curvature: Curvature


class NewtonOptimiser:
    """Minimises one model's total log loss plus a quadratic penalty using Newton's method.

    With d = weights - initial_weights, the penalty is `tilt`' d + d' `penalty` d / 2. The optimiser is `done`
    once a full step is expected to lower the objective by less than `tolerance`.
    """

    def __init__(
        self,
        initial_weights: np.ndarray,
        penalty: Curvature,
        trainable_mask: np.ndarray,
        tolerance: float,
        tilt: np.ndarray | float = 0.0,
    ):
        self.weights = initial_weights.copy()
        self.done = False
        self._anchor = initial_weights
        self._penalty = penalty
        self._tilt = tilt
        self._free = trainable_mask
        self._tolerance = tolerance
        self._accepted = initial_weights
        self._objective = np.inf
        self._gradient = np.zeros(len(initial_weights))

    def advance(self, stats: PassStatistics) -> None:
        """Take a Newton step from the current weights, or backtrack if the last step increased the objective."""
        offset = self.weights - self._anchor
        penalty_gradient = self._penalty @ offset
        objective = stats.loss + offset @ (self._tilt + penalty_gradient / 2)
        if not objective <= self._objective + _LOSS_NOISE * abs(self._objective):
            self._back_off(objective)
            return
        gradient = stats.gradient + self._tilt + penalty_gradient
        step = -(stats.curvature + self._penalty).solve(gradient, self._free)
        self._accepted, self._objective, self._gradient = (
            self.weights,
            objective,
            gradient,
        )
        self.done = -gradient @ step / 2 < self._tolerance
        self.weights = self.weights + step

    def _back_off(self, objective: float) -> None:
        """Backtrack by quadratic interpolation, clamped to between 0.1 and 0.5 of the last step."""
        step = self.weights - self._accepted
        linear_decrease = -self._gradient @ step
        step_size = linear_decrease / (
            2 * (objective - self._objective + linear_decrease)
        )
        self.weights = self._accepted + step * min(
            max(np.nan_to_num(step_size), 0.1), 0.5
        )
