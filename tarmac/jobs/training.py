"""Jobs that train, save and release individual classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarmac import files
from tarmac.models import classifier, store
from tarmac.models.features import FLIGHT_FEATURES, LABEL
from tarmac.models.fitting import OVERALL, fit_model
from tarmac.models.promotion import DECISION_COLUMNS, promote
from tarmac.operators.sampling import split_rows
from tarmac.plans.cleaning import clean_flights, model_inputs
from tarmac.plans.evaluation import MIN_AUROC
from tarmac.plans.experiments import RIDGE_PENALTY
from tarmac.sources.catalog import load
from tarmac.sources.tables import write_metrics, write_table
from tarmac.workspace import create_local_dataframe, resolve_output_folder

# Treating month and hour as categorical features lets the model capture seasonality and the
# build-up of delays through the day, which a single linear coefficient cannot.
SEASONAL_CATEGORIES = {"month": "flight_month", "hour": "floor(crs_dep_time / 100)"}
_CHALLENGER_PARAMS = {"regParam": RIDGE_PENALTY, "maxIter": 20}


def deduplicate_predictions(scored_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the flight ID, `extra_cols`, label and probability, and drop duplicate rows."""
    return scored_df.select("flight_id", *extra_cols, LABEL, "probability").distinct()


def save_and_reload_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload a classifier, and score the holdout set with both the original and reloaded models."""
    model_path = files.join(resolve_output_folder(spark, out_dir), "model")
    model = classifier.fit_classifier(load(spark, data_dir, "labelled_flights"))
    classifier.save_model(spark, model, model_path)
    test_df = load(spark, data_dir, "holdout_flights")
    scored_df = classifier.score(model, test_df).select(
        *test_df.columns, col("probability").alias("probability_before")
    )
    rescored_df = classifier.score(classifier.load_model(spark, model_path), scored_df)
    probability_after = col("probability").alias("probability_after")
    return rescored_df.select(
        "flight_id", LABEL, "probability_before", probability_after
    ).distinct()


def export_model_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the classifier and export its weights by feature and category for use outside MLlib."""
    model = classifier.fit_classifier(
        FLIGHT_FEATURES.trainable(load(spark, data_dir, "labelled_flights"))
    )
    weights = classifier.weights_table(spark, model).coalesce(1)
    return write_table(
        weights, files.join(resolve_output_folder(spark, out_dir), "weights")
    )


def train_on_all_flights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and register the classifier on the cleaned flights without sampling, and score the test split.

    The raw flights are split first, so each row is cleaned once and the cleaned data need not be materialised.
    """
    carriers = load(spark, data_dir, "carriers")
    splits = split_rows(load(spark, data_dir, "flights"), key="flight_id")
    train_df, test_df = (
        model_inputs(clean_flights(split_df, carriers)) for split_df in splits
    )
    model = fit_model(train_df, FLIGHT_FEATURES, tolerance=OVERALL)
    store.register(
        model.weights(),
        files.join(resolve_output_folder(spark, out_dir), "all_flights_model_store"),
    )
    return deduplicate_predictions(model.score(test_df))


def train_nonlinear_challenger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save an additive model with categorical month and hour features, and score the holdout set.

    It needs no more passes over the data than the linear model, whereas boosted trees need hundreds.
    """
    train_df = load(spark, data_dir, "labelled_flights")
    model = classifier.fit_classifier(
        train_df, derived=SEASONAL_CATEGORIES, **_CHALLENGER_PARAMS
    )
    classifier.save_model(
        spark, model, files.join(resolve_output_folder(spark, out_dir), "challenger")
    )
    return deduplicate_predictions(
        classifier.score(model, load(spark, data_dir, "holdout_flights"))
    )


def fit_converged_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the unregularised classifier to convergence and score the training set."""
    labelled_df = load(spark, data_dir, "labelled_flights")
    return deduplicate_predictions(
        fit_model(labelled_df, FLIGHT_FEATURES).score(labelled_df)
    )


def fit_ridge_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an L2-regularised classifier to limit overfitting on rare airports, and score the holdout set."""
    model = fit_model(
        load(spark, data_dir, "labelled_flights"), FLIGHT_FEATURES, RIDGE_PENALTY
    )
    return deduplicate_predictions(
        model.score(load(spark, data_dir, "holdout_flights"))
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a candidate and promote it only if it passes the quality gate and outperforms the current model.

    A promoted model is registered in the output folder's copy of the model store, alongside a JSON record
    of the decision. Evaluation uses the exact weights table that would be released and served.
    """
    folder = resolve_output_folder(spark, out_dir)
    store_path = files.join(folder, "model_store")
    store.seed_store(load(spark, data_dir, "model_weights"), store_path)
    train_df = load(spark, data_dir, "labelled_flights")
    test_df = load(spark, data_dir, "holdout_flights")
    decision_df = create_local_dataframe(
        spark, [promote(train_df, test_df, store_path, MIN_AUROC)], DECISION_COLUMNS
    )
    return write_metrics(decision_df, files.join(folder, "promotion"))
