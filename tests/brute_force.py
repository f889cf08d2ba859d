"""Naive single-process reference implementations of the model computations, using dense matrices."""

import hashlib
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pandas as pd

NUMERIC_FEATURES = ["flight_month", "day_of_month", "distance", "crs_dep_time"]
CATEGORICAL_FEATURES = ["carrier_code", "origin"]


def labelled(data_dir: str, table_name: str) -> pd.DataFrame:
    """Load a labelled table, dropping rows with a missing numeric feature."""
    return (
        pd.read_parquet(Path(data_dir) / f"{table_name}.parquet")
        .dropna(subset=NUMERIC_FEATURES)
        .reset_index(drop=True)
    )


def buckets(df: pd.DataFrame, salt: str) -> np.ndarray:
    digests = [
        hashlib.md5(f"{salt}:42:{key}".encode()).hexdigest() for key in df["flight_id"]
    ]
    return np.array([int(digest[:8], 16) % 10_000 for digest in digests])


def fit(
    train_df: pd.DataFrame,
    numeric=NUMERIC_FEATURES,
    categorical=CATEGORICAL_FEATURES,
    penalty: float = 0.0,
) -> Callable[[pd.DataFrame], np.ndarray]:
    """Fit a logistic regression to convergence and return a function that predicts margins.

    Without regularisation, the weight of an unseen category is undetermined, so its column's median weight is used.
    """
    categories = {name: train_df[name].unique() for name in categorical}

    def encode_features(df: pd.DataFrame) -> np.ndarray:
        one_hot = [
            df[name].to_numpy()[:, None] == values
            for name, values in categories.items()
        ]
        return np.hstack([df[list(numeric)].to_numpy(float), *one_hot])

    mean = encode_features(train_df).mean(axis=0)
    std = encode_features(train_df).std(axis=0, ddof=1)

    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        standardised = (encode_features(df) - mean)[:, std > 0] / std[std > 0]
        return np.hstack([np.ones((len(df), 1)), standardised])

    x = build_design_matrix(train_df)
    y = train_df["label"].to_numpy()
    ridge = np.r_[0.0, np.full(x.shape[1] - 1, max(penalty, 1e-12))]

    def objective(weights: np.ndarray) -> float:
        return log_loss(x @ weights, y) + ridge @ weights**2 / 2

    def predict_margins(df: pd.DataFrame) -> np.ndarray:
        for name in [] if penalty else categorical:
            per_category_df = train_df.iloc[[0] * len(categories[name])].assign(
                **{name: categories[name]}
            )
            effects = train_df[name].map(
                dict(
                    zip(
                        categories[name],
                        build_design_matrix(per_category_df) @ weights,
                        strict=True,
                    )
                )
            )
            median_category = train_df[name].iloc[
                np.argsort(effects.to_numpy())[(len(train_df) - 1) // 2]
            ]
            df = df.assign(
                **{
                    name: df[name].where(
                        df[name].isin(categories[name]), median_category
                    )
                }
            )
        return build_design_matrix(df) @ weights

    weights = np.zeros(x.shape[1])
    for _ in range(100):
        p = sigmoid(x @ weights)
        gradient = x.T @ (p - y) / len(y) + ridge * weights
        step = np.linalg.solve(
            (x.T * (p * (1 - p))) @ x / len(y) + np.diag(ridge), gradient
        )
        if gradient @ step < 1e-11:
            weights -= step
            return predict_margins
        while objective(weights - step) > objective(weights):
            step /= 2
        weights -= step
    raise AssertionError("no convergence")


def compute_margins(df: pd.DataFrame, weights: pd.DataFrame) -> np.ndarray:
    scalar_weights = weights[weights["category"].isna()].set_index("feature")["weight"]
    margins = np.full(len(df), scalar_weights.get("intercept", 0.0))
    for name in NUMERIC_FEATURES:
        margins += scalar_weights.get(name, 0.0) * df[name].to_numpy(float)
    for name in CATEGORICAL_FEATURES:
        category_weights = weights[weights["feature"] == name].set_index("category")[
            "weight"
        ]
        margins += df[name].map(category_weights).fillna(0.0).to_numpy(float)
    return margins


def load_latest_weights(data_dir: str) -> pd.DataFrame:
    weights = pd.read_parquet(Path(data_dir) / "model_weights.parquet")
    return weights[weights["model_version"] == weights["model_version"].max()]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def log_loss(margins: np.ndarray, labels) -> float:
    return float(np.mean(np.logaddexp(0, margins) - np.asarray(labels) * margins))


def auroc(scores, labels) -> float | None:
    """Compute AUROC by comparing all positive-negative pairs."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positives = scores[labels == 1, None]
    negatives = scores[labels != 1]
    if not positives.size or not negatives.size:
        return None
    return float(np.mean(positives > negatives) + np.mean(positives == negatives) / 2)
