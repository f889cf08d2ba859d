"""Training passes that compute the loss and its derivatives for many models with a few joins and one aggregation.

The rows are cached once. Each pass joins them to the weights, sending each weight only once, and aggregates by
model and cell (a combination of categories). Partial aggregation prevents frequent cells from causing skew.

Only the most frequent cells, `CELLS_PER_WEIGHT` per category, are aggregated individually. All other rows are
pooled: each is split equally across one pooled cell per category it has, in which that category is repeated
for every feature. Loss and gradient remain exact, and the curvature can only be overestimated, which reduces
the step size but does not change the optimum. Data collected to the driver is thus also linear in the weight count.
"""

from collections.abc import Collection, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    when,
    xxhash64,
)

from tarmac.models.features import LABEL, Features
from tarmac.models.newton import (
    Curvature,
    WeightLayout,
    PassStatistics,
    scatter_cell_sums,
)
from tarmac.operators.lookup import Lookup, may_broadcast
from tarmac.workspace import cached, create_local_dataframe

CELLS_PER_WEIGHT = 64

# One (feature, category) pair per categorical feature.
Cell = tuple[tuple[str, str | None], ...]

# Estimated hash table footprint of a numeric value and of a string key.
_BYTES_PER_VALUE, _BYTES_PER_KEY = 16, 128


class TrainingRows:
    """Cached training data, split into parts. Each model trains on a subset of the parts.

    `parts` and `categories` hold the distinct values in the data, and `cells` maps each `cell` hash to its categories.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Features,
        parts: list,
        categories: dict[str, set],
        cells: dict[int, Cell],
    ):
        self._rows = rows
        self._features = features
        self.parts = parts
        self.categories = categories
        self._keys = np.array(sorted(cells), np.int64)
        self._cells = [cells[key] for key in sorted(cells)]
        self._shares = np.array(
            [len(set(cell)) / len(cell) if cell else 1.0 for cell in self._cells]
        )

    def sums(
        self, layout: WeightLayout, models: Mapping[Any, tuple[np.ndarray, Collection]]
    ) -> dict[Any, PassStatistics]:
        """Compute every model's statistics in one pass. `models` maps each name to (weights, training parts)."""
        if not models:
            return {}
        slots = cell_slots(layout, self._cells)
        num_scalars = layout.scalars
        stats = self._aggregate(
            self._with_weights(layout, list(models.values()))
        ).sort_by("model")
        model_idx = stats["model"].to_numpy()
        cell_idx = np.searchsorted(self._keys, stats["cell"].to_numpy())
        counts, losses, *columns = (
            self._shares[cell_idx] * column.to_numpy() for column in stats.columns[2:]
        )
        errors = np.stack(columns[:num_scalars], axis=1)
        moments = np.empty((stats.num_rows, num_scalars, num_scalars))
        for (i, j), values in zip(
            zip(*np.triu_indices(num_scalars), strict=True),
            columns[num_scalars:],
            strict=True,
        ):
            moments[:, i, j] = moments[:, j, i] = values
        bounds = np.searchsorted(model_idx, np.arange(len(models) + 1))
        results = {}
        for name, start, stop in zip(models, bounds[:-1], bounds[1:], strict=True):
            row_idx = start + np.argsort(cell_idx[start:stop])
            model_slots = slots[cell_idx[row_idx]]
            curvature = Curvature(model_slots, moments[row_idx], np.zeros(layout.size))
            gradient = scatter_cell_sums(model_slots, errors[row_idx], layout.size)
            results[name] = PassStatistics(
                round(counts[row_idx].sum()),
                float(losses[row_idx].sum()),
                gradient,
                curvature,
            )
        return results

    def _with_weights(self, layout: WeightLayout, models: list[tuple]) -> DataFrame:
        """Join each row to its category weights (arrays indexed by model), then to each model that trains on it."""
        spark = self._rows.sparkSession
        df = self._rows
        weights = np.array([vector for vector, _ in models])
        for i, name in enumerate(self._features.categorical):
            records = [
                (value, weights[:, layout.slots[name, value]])
                for value in self.categories[name]
            ]
            size = sum(
                _BYTES_PER_KEY + len(value.encode()) + _BYTES_PER_VALUE * len(models)
                for value, _ in records
            )
            effects_df = create_local_dataframe(
                spark, records, f"c{i} string, effects{i} array<double>"
            )
            df = Lookup(effects_df, may_broadcast(size)).attach(df, [f"c{i}"], "left")
        scalar_weights = weights[:, : layout.scalars].tolist()
        assignments = [
            (part, i, *scalar_weights[i])
            for i, (_, parts) in enumerate(models)
            for part in parts
        ]
        columns = [
            f"part {dict(df.dtypes)['part']}",
            "model int",
            *(f"w{i} double" for i in range(layout.scalars)),
        ]
        can_broadcast = may_broadcast(
            len(assignments) * (_BYTES_PER_KEY + _BYTES_PER_VALUE * layout.scalars)
        )
        return Lookup(
            create_local_dataframe(spark, assignments, ", ".join(columns)),
            can_broadcast,
        ).attach(df, ["part"])

    def _aggregate(self, joined_df: DataFrame) -> pa.Table:
        values = ["1d", *(f"x{i}" for i in range(1, len(self._features.numeric) + 1))]
        effects = (
            f"coalesce(effects{i}[model], 0d)"
            for i in range(len(self._features.categorical))
        )
        margin = " + ".join(
            [*(f"w{i} * {value}" for i, value in enumerate(values)), *effects]
        )
        # Using `against`, the margin of the incorrect label, avoids overflow and catastrophic cancellation.
        df = joined_df.selectExpr(
            "model", "cell", *values[1:], "sign", f"-sign * ({margin}) AS against"
        )
        df = df.selectExpr("*", "exp(-abs(against)) AS odds")
        df = df.selectExpr(
            "*",
            "-sign * if(against > 0, 1d, odds) / (1 + odds) AS error",
            "odds / ((1 + odds) * (1 + odds)) AS bend",
        )
        hessian_terms = [
            f"bend * {a} * {b}" for i, a in enumerate(values) for b in values[i:]
        ]
        terms = [
            "log1p(odds) + greatest(against, 0d)",
            *(f"error * {value}" for value in values),
            *hessian_terms,
        ]
        agg_exprs = (expr(f"sum({term}) AS s{i}") for i, term in enumerate(terms))
        return df.groupBy("model", "cell").agg(count("*"), *agg_exprs).toArrow()


def cell_slots(layout: WeightLayout, cells: list[Cell]) -> np.ndarray:
    """Return the weight indices of each cell's categories, with shape (cells, categorical features)."""
    slots = [layout.slots[pair] for cell in cells for pair in cell]
    return np.array(slots, np.int64).reshape(len(cells), len(layout.categorical))


@contextmanager
def training_rows(
    rows: DataFrame, features: Features, part: Column
) -> Iterator[TrainingRows]:
    """Yield the trainable rows with a non-null `part`, read once and cached until the context exits."""
    numeric_cols = (
        col(name).cast("double").alias(f"x{i}")
        for i, name in enumerate(features.numeric, 1)
    )
    aliases = {f"c{i}": name for i, name in enumerate(features.categorical)}
    sign = when(col(LABEL) == 1, 1.0).otherwise(-1.0).alias("sign")
    categorical_cols = (col(name).alias(alias) for alias, name in aliases.items())
    valid_df = features.trainable(rows).select(
        part.alias("part"), *categorical_cols, *numeric_cols, sign
    )
    with ExitStack() as stack:
        df = stack.enter_context(
            cached(
                valid_df.filter(col("part").isNotNull()).withColumn(
                    "cell", _key(aliases)
                )
            )
        )
        if aliases and df.rdd.getNumPartitions() == 1:
            # A single partition would leave the other cores idle in every pass. Repartition by cell to get
            # the most out of partial aggregation.
            parallelism = rows.sparkSession.sparkContext.defaultParallelism
            df = stack.enter_context(cached(df.repartition(parallelism, "cell")))
        parts, *distinct_values = df.agg(*map(collect_set, ["part", *aliases])).first()
        max_cells = int(
            CELLS_PER_WEIGHT * sum(len(values) + 1 for values in distinct_values)
        )
        top_cells = (
            df.groupBy("cell", *aliases)
            .count()
            .orderBy(desc("count"), "cell")
            .limit(max_cells + 1)
            .toArrow()
        )
        cells = {
            row["cell"]: tuple((name, row[alias]) for alias, name in aliases.items())
            for row in top_cells.to_pylist()
        }
        if len(aliases) > 1 and len(cells) > max_cells:
            pooled_df, pooled_cells = _pool_cells(df, aliases, cells)
            df, cells = stack.enter_context(cached(pooled_df)), cells | pooled_cells
        categories = dict(
            zip(features.categorical, map(set, distinct_values), strict=True)
        )
        yield TrainingRows(df, features, sorted(parts), categories, cells)


def _key(columns: Collection[str]) -> Column:
    """Hash the column names and values. Spark's hash skips nulls, so a null flag is included for each column."""
    return xxhash64(
        lit(",".join(columns)),
        *(value for name in columns for value in (isnull(name), name)),
    )


def _pool_cells(
    rows: DataFrame, aliases: Mapping[str, str], top_cells: Collection[int]
) -> tuple[DataFrame, dict]:
    """Explode rows outside `top_cells` into one row per pooled cell. Return all rows and the pooled cells by hash."""
    top_df = create_local_dataframe(
        rows.sparkSession,
        [(key, True) for key in top_cells],
        "cell bigint, is_apart boolean",
    )
    flagged_df = Lookup.measured(top_df).attach(rows, ["cell"], "left")
    cells = when(col("is_apart"), array("cell")).otherwise(
        array(*(_key([alias]) for alias in aliases))
    )
    pooled_cells = {
        key: ((name, value),) * len(aliases)
        for alias, name in aliases.items()
        for key, value in rows.select(_key([alias]), alias).distinct().collect()
    }
    return flagged_df.withColumn("cell", explode(cells)).drop("is_apart"), pooled_cells
