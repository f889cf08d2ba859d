"""The production classifier: an MLlib pipeline of string indexing, one-hot encoding, vector
assembly and logistic regression, saved and loaded as a single model."""

import math
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarmac import files
from tarmac.models.features import FLIGHT_FEATURES, LABEL, Features
from tarmac.models.linear import INTERCEPT, WEIGHT_COLUMNS, Weight, with_prediction
from tarmac.workspace import cached, create_local_dataframe

MAX_ITERATIONS = 10

# MLlib names vector slots after their categories. It rejects empty names and reserves a few
# others, so every category is prefixed before it is indexed.
_PREFIX = "="
_TAGGED = "_tagged"
_INDEX = "_index"
_INDICATORS = "_indicators"

# The subdirectory where MLlib stores a saved pipeline's metadata.
_METADATA = "metadata"

# Replaces the infinite intercept of a model trained on a single class.
_SATURATED_MARGIN = 30.0


class NoTrainingRowsError(ValueError):
    def __init__(self) -> None:
        super().__init__(
            "there are no labelled rows with complete features to train on"
        )


def fit_classifier(
    train: DataFrame,
    features: Features = FLIGHT_FEATURES,
    derived: Mapping[str, str] | None = None,
    **params: Any,
) -> PipelineModel:
    """Fit the category encoders and the logistic regression on `train` only.

    The input is scanned once and the required columns are cached. Rows with a missing label or a
    missing or non-finite numeric feature contribute to the vocabularies, but not to the weights.

    `derived` maps the names of extra categorical features to SQL expressions over the input features;
    they are part of the saved pipeline. `params` are passed to MLlib's `LogisticRegression`, which by
    default is unregularised and stops after `MAX_ITERATIONS`.
    """
    categorical_exprs = {name: f"`{name}`" for name in features.categorical} | dict(
        derived or {}
    )
    regression = LogisticRegression(
        **{"labelCol": LABEL, "family": "binomial", "maxIter": MAX_ITERATIONS, **params}
    )
    with cached(train.select(*features.columns, LABEL)) as df:
        if features.trainable(df).isEmpty():
            raise NoTrainingRowsError
        encoder = Pipeline(
            stages=encoding_stages(features.numeric, categorical_exprs)
        ).fit(df)
        return PipelineModel(
            [*encoder.stages, regression.fit(encoder.transform(features.trainable(df)))]
        )


def encoding_stages(
    numeric_cols: Sequence[str], categorical_exprs: Mapping[str, str]
) -> list:
    """Return the pipeline stages that build the `features` vector, in the layout described by `Vocabulary`."""
    tagged_cols, index_cols, one_hot_cols = (
        [name + suffix for name in categorical_exprs]
        for suffix in (_TAGGED, _INDEX, _INDICATORS)
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *one_hot_cols],
        outputCol="features",
        handleInvalid="skip",
    )
    if not categorical_exprs:
        return [assembler]
    tagged_sql = ", ".join(
        f"concat('{_PREFIX}', {expr}) AS `{name}{_TAGGED}`"
        for name, expr in categorical_exprs.items()
    )
    return [
        SQLTransformer(statement=f"SELECT *, {tagged_sql} FROM __THIS__"),
        StringIndexer(
            inputCols=tagged_cols, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(
            inputCols=index_cols, outputCols=one_hot_cols, handleInvalid="keep"
        ),
        assembler,
    ]


def score(
    model: PipelineModel, df: DataFrame, index_cols: Mapping[str, str] | None = None
) -> DataFrame:
    """Add `margin`, `probability` and `prediction`. Rows missing a numeric feature are dropped.

    `index_cols` maps categorical features to output columns for their category indices. Categories are
    indexed by descending training frequency; unseen and null values get the vocabulary size as their index.
    """
    index_exprs = [
        col(feature + _INDEX).cast("int").alias(name)
        for feature, name in (index_cols or {}).items()
    ]
    margin = vector_to_array(col("rawPrediction"))[1].alias("margin")
    return with_prediction(
        model.transform(df).select(*df.columns, *index_exprs, margin)
    )


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the model and its vocabularies, overwriting any existing model at `path`."""
    files.require_safe_to_overwrite(spark, path, own_names=(_METADATA, "stages"))
    model.write().overwrite().save(path)


def is_saved_model(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, files.join(path, _METADATA))


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    return PipelineModel.read().session(spark).load(path)


def list_weights(model: PipelineModel) -> list[Weight]:
    """Return (feature, category, weight) tuples. Weights are on the original feature scale and always finite."""
    *encoders, assembler, regression = model.stages
    slots: list[tuple[str, str | None] | None] = [
        (name, None)
        for name in assembler.getInputCols()
        if not name.endswith(_INDICATORS)
    ]
    if encoders:
        indexer = encoders[1]
        for column, labels in zip(
            indexer.getInputCols(), indexer.labelsArray, strict=True
        ):
            # Each one-hot block ends with a slot for unseen values, whose weight stays 0 during training.
            slots += [
                *[
                    (column.removesuffix(_TAGGED), label.removeprefix(_PREFIX))
                    for label in labels
                ],
                None,
            ]
    intercept = regression.intercept
    if math.isinf(intercept):
        intercept = math.copysign(_SATURATED_MARGIN, intercept)
    slot_weights = zip(slots, regression.coefficients.toArray().tolist(), strict=True)
    return [
        (INTERCEPT, None, intercept),
        *[(*slot, weight) for slot, weight in slot_weights if slot],
    ]


def weights_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Export the model as a weights table that reproduces its scores without MLlib."""
    return create_local_dataframe(spark, list_weights(model), WEIGHT_COLUMNS)
