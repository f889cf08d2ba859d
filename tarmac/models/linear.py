"""Linear models stored as a weights table and scored with joins.

A weights table has the columns `feature`, `category` and `weight`, plus a key column that identifies
the model. A row's margin is the weight of the feature 'intercept', plus weight times value for each
numeric feature, plus the weight of each of its categories. Missing weights default to 0.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tarmac.functions.logistic import sigmoid
from tarmac.models.features import Features
from tarmac.operators.lookup import Lookup, may_broadcast, estimate_row_bytes
from tarmac.operators.reshaping import replicate_rows
from tarmac.workspace import create_local_dataframe

INTERCEPT = "intercept"
WEIGHT_COLUMNS = "feature string, category string, weight double"

Weight = tuple[str, str | None, float]

# Estimated size of a weight's hash table entry, excluding the category string.
_BYTES_PER_WEIGHT = 128


@dataclass(frozen=True)
class ModelSummary:
    """Driver-side summary of a model: its intercept, numeric coefficients and estimated size."""

    scalars: tuple[float, ...]
    size_in_bytes: int


@dataclass(frozen=True)
class LinearModels:
    """The models in a weights table, identified by its `key` column."""

    table: DataFrame
    key: str
    features: Features
    summaries: Mapping[Any, ModelSummary]

    @classmethod
    def from_table(
        cls, table: DataFrame, key: str, features: Features
    ) -> "LinearModels":
        scalar_aggs = [
            expr(f"coalesce(max(if(feature = '{name}', weight, null)), 0)")
            for name in _scalar_feature_names(features)
        ]
        summary_rows = (
            table.groupBy(key)
            .agg(F.sum(estimate_row_bytes(table.schema)), *scalar_aggs)
            .collect()
        )
        summaries = {
            name: ModelSummary(tuple(values), size)
            for name, size, *values in sorted(summary_rows)
        }
        return cls(table, key, features, summaries)

    @classmethod
    def from_weights(
        cls,
        spark: SparkSession,
        weights: Mapping[Any, Sequence[Weight]],
        key_ddl: str,
        features: Features,
    ) -> "LinearModels":
        """Build models from weights held on the driver. `key_ddl` is the name and type of the key column."""
        rows = [
            (name, *weight)
            for name, model_weights in weights.items()
            for weight in model_weights
        ]
        table = create_local_dataframe(spark, rows, f"{key_ddl}, {WEIGHT_COLUMNS}")
        summaries = {}
        for name, model_weights in weights.items():
            scalar_weights = {
                feature: weight
                for feature, category, weight in model_weights
                if category is None
            }
            size = sum(
                _BYTES_PER_WEIGHT + len((category or "").encode())
                for _, category, _ in model_weights
            )
            summaries[name] = ModelSummary(
                tuple(
                    scalar_weights.get(feature, 0.0)
                    for feature in _scalar_feature_names(features)
                ),
                size,
            )
        return cls(table, table.columns[0], features, summaries)

    @property
    def names(self) -> list[Any]:
        return list(self.summaries)

    @property
    def is_small(self) -> bool:
        """Whether the weights are small enough to broadcast or collect."""
        return may_broadcast(
            sum(summary.size_in_bytes for summary in self.summaries.values())
        )

    def only(self, name: Any) -> "LinearModels":
        return replace(
            self,
            table=self.table.filter(col(self.key) == name),
            summaries={name: self.summaries[name]},
        )

    def weights(self) -> DataFrame:
        """Return the weights table without its key column, the format used to register a single model."""
        return self.table.select("feature", "category", "weight")

    def literal(self, name: Any) -> Column:
        """Return a model name as a literal with the key column's name and type."""
        return lit(name).cast(self._key_type).alias(self.key)

    def listing(self) -> DataFrame:
        """Return a DataFrame of model keys, one row per model."""
        return create_local_dataframe(
            self.table.sparkSession,
            [(name,) for name in self.names],
            f"`{self.key}` {self._key_type}",
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Score each scorable row once per model, adding the key, `margin`, `probability` and `prediction`."""
        if len(self.summaries) != 1:
            return self.score_assigned(
                replicate_rows(df, self.key, self.names, self._key_type)
            )
        ((name, summary),) = self.summaries.items()
        scalar_exprs = [f"double('{weight!r}')" for weight in summary.scalars]
        scored = self._add_up(
            self.features.scorable(df), df.columns, scalar_exprs, None, "margin"
        )
        return with_prediction(scored.select("*", self.literal(name)))

    def score_assigned(self, df: DataFrame) -> DataFrame:
        """Like `score`, but score each row only with the model named in its key column."""
        return with_prediction(self.add_margin(self.features.scorable(df), self.key))

    def add_margin(
        self, df: DataFrame, model_col: str, into: str = "margin"
    ) -> DataFrame:
        """Add each row's margin under the model named in `model_col`, or null if no model matches."""
        scalar_cols = [
            f"`_weight_{name}`" for name in _scalar_feature_names(self.features)
        ]
        schema = ", ".join(
            [
                f"`{model_col}` {self._key_type}",
                *[f"{name} double" for name in scalar_cols],
            ]
        )
        scalar_rows = [
            (name, *summary.scalars) for name, summary in self.summaries.items()
        ]
        joined = Lookup(
            create_local_dataframe(df.sparkSession, scalar_rows, schema), self.is_small
        ).attach(df, [model_col], "left")
        return self._add_up(joined, df.columns, scalar_cols, model_col, into)

    @property
    def _key_type(self) -> str:
        return self.table.schema[self.key].dataType.simpleString()

    def _add_up(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        scalar_exprs: Sequence[str],
        model_col: str | None,
        into: str,
    ) -> DataFrame:
        """Join the category weights and sum the margin. `scalar_exprs` gives the intercept and slopes as SQL."""
        intercept, *slopes = scalar_exprs
        terms = [
            intercept,
            *[
                f"{slope} * `{name}`"
                for slope, name in zip(slopes, self.features.numeric, strict=True)
            ],
        ]
        for name in self.features.categorical:
            join_keys = {name: "category"} | (
                {model_col: self.key} if model_col else {}
            )
            category_weights = self.table.filter(f"feature = '{name}'").selectExpr(
                *[f"`{column}` AS `{alias}`" for alias, column in join_keys.items()],
                f"weight AS `_weight_{name}`",
            )
            df = Lookup(category_weights, self.is_small).attach(
                df, list(join_keys), "left"
            )
            terms.append(f"coalesce(`_weight_{name}`, 0)")
        return df.selectExpr(
            *[f"`{name}`" for name in keep_cols], f"{' + '.join(terms)} AS `{into}`"
        )


def with_prediction(df: DataFrame) -> DataFrame:
    """Add the positive-class `probability` and the `prediction` (1.0 or 0.0), computed from `margin`."""
    margin = col("margin")
    return df.withColumns(
        {"probability": sigmoid(margin), "prediction": (margin > 0).cast("double")}
    )


def _scalar_feature_names(features: Features) -> tuple[str, ...]:
    return INTERCEPT, *features.numeric
