"""Labels, probabilities and losses of a binary classifier that outputs a margin (log odds)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, lit, log1p, when


def threshold_label(value: Column, threshold: float) -> Column:
    """Return 1.0 if the value is strictly above the threshold, else 0.0."""
    return when(value > threshold, 1.0).otherwise(0.0)


def sigmoid(margin: Column) -> Column:
    """Convert a margin to the probability of the positive class."""
    return 1.0 / (1.0 + exp(-margin))


def log_loss(margin: Column, positive: Column) -> Column:
    """Return the negative natural log of the predicted probability of the true class.

    The loss is computed from the margin, so no clipping is needed when the probability rounds to
    0 or 1 in double precision.
    """
    wrong_class_margin = when(positive, -margin).otherwise(margin)
    return greatest(wrong_class_margin, lit(0.0)) + log1p(exp(-F.abs(margin)))
