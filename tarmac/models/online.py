"""Incrementally update a linear model with new labelled rows, without rereading historical data.

Historical rows are summarised in the evidence table: the Hessian of their loss, stored as a fixed number of
sums per observed combination of categories. An update minimises the loss on the new rows, using that Hessian
as a quadratic penalty around the previous weights. Well-supported weights therefore change little, uncertain
ones adapt quickly, and a sequence of updates approximates a single batch fit on all rows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tarmac.models.fitting import OVERALL, run_optimisers, named_weights
from tarmac.models.linear import INTERCEPT, WEIGHT_COLUMNS, LinearModels
from tarmac.models.newton import Curvature, NewtonOptimiser, WeightLayout
from tarmac.models.passes import cell_slots, training_rows
from tarmac.workspace import create_local_dataframe

# Column that marks a row as an addition (1) or a retraction of a previously learned row (-1).
SIGN = "sign"

# L2 penalty on weight changes, applied even without evidence. Equivalent to a prior std dev of 0.1 on the margin.
INERTIA = 100.0

# Evidence decays by a factor of e over this many new rows, so that the model can adapt to drift.
MEMORY_ROWS = 10_000_000


@dataclass(frozen=True)
class ModelUpdate:
    """The updated weights and evidence, and the previous model's log loss on the new rows."""

    weights: DataFrame
    evidence: DataFrame
    rows: int
    rows_taken_back: int
    log_loss_before: float | None


def update_model(
    model: LinearModels,
    evidence_df: DataFrame | None,
    batch_df: DataFrame,
    inertia: float = INERTIA,
    memory_rows: float = MEMORY_ROWS,
) -> ModelUpdate | None:
    """Update the model with a batch of rows, using the evidence from the previous update, if any.

    If the batch has a `SIGN` column, rows with a negative sign are retractions of previously learned rows:
    their contribution to the weights and the evidence is removed. Returns None if no row is trainable.
    """
    features = model.features
    spark = batch_df.sparkSession
    with training_rows(
        batch_df, features, col(SIGN) > 0 if SIGN in batch_df.columns else lit(True)
    ) as data:
        if not data.parts:
            return None
        weight_map = {
            (row["feature"], row["category"]): row["weight"]
            for row in model.table.toArrow().to_pylist()
        }
        cells, moments = _read_evidence(evidence_df, 1 + len(features.numeric))
        known_pairs = {*weight_map, *(pair for cell in cells for pair in cell)}
        categories = {
            name: {
                *batch_values,
                *(value for feature, value in known_pairs if feature == name),
            }
            - {None}
            for name, batch_values in data.categories.items()
        }
        layout = WeightLayout((INTERCEPT, *features.numeric), categories)
        prior_weights = (
            np.array([weight_map.get(name, 0.0) for name in layout.names])
            * layout.weighted
        )
        added, retracted = data.sums(
            layout, {"new": (prior_weights, [True]), "old": (prior_weights, [False])}
        ).values()
        prior = Curvature(
            cell_slots(layout, cells),
            moments * math.exp(-added.rows / memory_rows),
            np.zeros(layout.size),
        )
        prior = _downweight_curvature(prior, retracted.curvature)

        # Scale the penalty per feature: a numeric weight's effect on the margin is proportional to the
        # feature's typical magnitude, whereas an indicator has magnitude 1.
        hessian_diag = (prior + added.curvature + retracted.curvature).diagonal()
        mean_squares = np.ones(layout.size)
        mean_squares[1 : layout.scalars] = hessian_diag[1 : layout.scalars] / (
            hessian_diag[0] or 1.0
        )
        penalty = prior + Curvature.of_ridge(layout, inertia * mean_squares)
        optimiser = NewtonOptimiser(
            prior_weights,
            penalty,
            layout.weighted,
            OVERALL.at(added.rows),
            tilt=-retracted.gradient,
        )
        optimiser.advance(added)
        run_optimisers(data, layout, {0: optimiser}, {0: [True]})

    weights_df = create_local_dataframe(
        spark, named_weights(layout, optimiser.weights), WEIGHT_COLUMNS
    )
    loss = added.loss / added.rows if added.rows else None
    return ModelUpdate(
        weights_df,
        _evidence_table(spark, layout, prior + added.curvature),
        added.rows,
        retracted.rows,
        loss,
    )


def _read_evidence(
    evidence_df: DataFrame | None, num_scalars: int
) -> tuple[list[tuple], np.ndarray]:
    if evidence_df is None:
        return [], np.zeros((0, num_scalars, num_scalars))
    table = evidence_df.toArrow()
    moments = table["moments"].combine_chunks().flatten().to_numpy()
    return [
        tuple(map(tuple, cell)) for cell in table["cell"].to_pylist()
    ], moments.reshape(-1, num_scalars, num_scalars)


def _evidence_table(
    spark: SparkSession, layout: WeightLayout, curvature: Curvature
) -> DataFrame:
    """Return one row per cell, with its (feature, category) pairs and its moments in row-major order."""
    slots, cell_idx = np.unique(curvature.slots, axis=0, return_inverse=True)
    moments = np.zeros((len(slots), layout.scalars**2))
    np.add.at(
        moments, cell_idx.ravel(), curvature.moments.reshape(-1, layout.scalars**2)
    )
    cells = pa.array(
        [[layout.names[slot] for slot in row] for row in slots.tolist()],
        pa.list_(pa.list_(pa.string())),
    )
    return spark.createDataFrame(
        pa.table(
            {"cell": cells, "moments": pa.array(list(moments), pa.list_(pa.float64()))}
        )
    )


def _downweight_curvature(prior: Curvature, retracted: Curvature) -> Curvature:
    """Scale each cell down by the retracted fraction of its weight. Unlike subtraction, this preserves convexity."""
    _, cell_idx = np.unique(
        np.concatenate([prior.slots, retracted.slots]), axis=0, return_inverse=True
    )
    prior_idx, retracted_idx = np.split(cell_idx.ravel(), [len(prior.slots)])
    weight = prior.moments[:, 0, 0]
    removed = np.bincount(retracted_idx, retracted.moments[:, 0, 0], len(cell_idx))[
        prior_idx
    ]
    scale = np.divide(
        weight - removed, weight, out=np.zeros(len(prior_idx)), where=weight > removed
    )
    return Curvature(prior.slots, prior.moments * scale[:, None, None], prior.ridge)
