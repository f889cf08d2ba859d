"""Split balance and feature drift checks that compare training data with test and inference data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, isnan, lit, log, when

from tarmac.models.features import FLIGHT_FEATURES, LABEL, stack_categories
from tarmac.operators.reshaping import stack

# Features not listed here get one bin per value.
_BIN_WIDTHS = {"distance": 250, "crs_dep_time": 100}

# Added to every bin count in both datasets, so PSI stays finite when a bin is empty in one of them.
_SMOOTHING = 0.5


def check_split_balance(split_df: DataFrame) -> DataFrame:
    """Count total and late rows per category in the train and test sets, and flag categories unseen in training."""
    is_train = col("split") == "train"
    is_positive = col(LABEL) == 1
    return (
        stack_categories(split_df, FLIGHT_FEATURES, "split", LABEL)
        .groupBy("feature", "category")
        .agg(
            count_if(is_train).alias("train_rows"),
            count_if(~is_train).alias("test_rows"),
            count_if(is_train & is_positive).alias("train_late"),
            count_if(~is_train & is_positive).alias("test_late"),
            (count_if(is_train) == 0).alias("unseen"),
        )
    )


def compute_feature_drift(train_df: DataFrame, upcoming_df: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) and count upcoming flights in bins unseen in training.

    PSI sums (q - p) ln(q / p) over the bins, where p and q are the training and upcoming proportions.
    Their denominators cancel out of the log term, so a single aggregation over the bin counts is enough.
    """
    tagged_dfs = [
        df.select(*FLIGHT_FEATURES.columns, lit(is_upcoming).alias("is_upcoming"))
        for df, is_upcoming in ((train_df, False), (upcoming_df, True))
    ]
    bin_counts = (
        stack(
            tagged_dfs[0].union(tagged_dfs[1]),
            ["is_upcoming"],
            map(_bin_feature, FLIGHT_FEATURES.columns),
        )
        .groupBy("feature", "number", "text")
        .agg(
            count_if(~col("is_upcoming")).alias("trained"),
            count_if("is_upcoming").alias("upcoming"),
        )
    )
    expected = col("trained") + _SMOOTHING
    actual = col("upcoming") + _SMOOTHING
    log_ratio = log(actual / expected)
    return bin_counts.groupBy("feature").agg(
        count("*").alias("bins"),
        (
            F.sum(actual * log_ratio) / F.sum(actual)
            - F.sum(expected * log_ratio) / F.sum(expected)
        ).alias("psi"),
        F.sum(when(col("trained") == 0, col("upcoming")).otherwise(0)).alias(
            "unseen_flights"
        ),
    )


def _bin_feature(name: str) -> dict[str, Column]:
    numeric_bin, category = lit(None), lit(None)
    if name in FLIGHT_FEATURES.categorical:
        category = col(name)
    else:
        numeric_bin = when(~isnan(name), floor(col(name) / _BIN_WIDTHS.get(name, 1)))
    return {
        "feature": lit(name),
        "number": numeric_bin.cast("bigint"),
        "text": category.cast("string"),
    }
