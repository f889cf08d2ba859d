"""Exact ROC analysis of a score against a binary label.

Rows with the same score never need to be shuffled to a single task, however skewed the scores are.
Rows with a null or NaN score are excluded, and a row is positive when its label is 1.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
)

from tarmac.functions.bands import log_band
from tarmac.operators.cleaning import drop_incomplete
from tarmac.operators.ranking import running_totals

# At this resolution a band contains at most about 2^24 distinct doubles. Relative to the lowest band,
# a band index has 41 bits, which two merges of adjacent bands shift out.
_BANDS_PER_OCTAVE = 2**28
_LOWEST_BAND = -(2**40)
_BITS_PER_MERGE = (21, 20)

# `monotonically_increasing_id` stores the partition ID in the upper bits and the row index in the lower bits.
_SLICE_BITS, _PLACE_BITS = 31, 33


def auroc(
    scored: DataFrame,
    by: Sequence[str] = (),
    score: str = "margin",
    label: str = "label",
) -> DataFrame:
    """Compute `positives`, `negatives` and `auroc` per group, or as a single row for the whole table.

    AUROC is the probability that a positive row scores higher than a negative one, with ties counting
    as half. It is null unless both classes are present.

    Rows are sorted within evenly sized range partitions, and concordant pairs (`wins`) are derived from the
    ranks of the positives. No state is kept per distinct score, since a model produces about one per row.
    Spark samples the range bounds in a separate pass, so cache an input that is expensive to compute.
    """
    # Emit each positive twice, before and after the negatives it ties with, so that ties count as half.
    tiebreakers = when(col(label) == 1, array(lit(-1), lit(1))).otherwise(array(lit(0)))
    sort_cols = [*by, "position", "side"]
    ranked = (
        drop_incomplete(scored, [score])
        .select(
            *by,
            col(score).cast("double").alias("position"),
            explode(tiebreakers).alias("side")
        )
        # Break ties by source partition so that a frequent score can span several range partitions.
        .withColumn("_source", spark_partition_id())
        .repartitionByRange(*sort_cols, "_source")
        .select(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_rank", monotonically_increasing_id())
    )
    is_positive = col("side") != 0
    row_index = col("_rank") % 2**_PLACE_BITS
    positive_count = count_if(is_positive)
    rank_sum = F.sum(
        when(is_positive, row_index).otherwise(0)
    ) - positive_count * F.min(row_index)
    partition_counts = ranked.groupBy(
        *by, shiftright("_rank", _PLACE_BITS).alias("position")
    ).agg(
        positive_count.alias("positives"),
        count_if(~is_positive).alias("negatives"),
        (rank_sum - shiftright(positive_count * (positive_count - 1), 1))
        .cast("double")
        .alias("wins"),
    )
    double_counted = _auroc_from_cells(
        _merge_bands(partition_counts, by, shiftright("position", _SLICE_BITS)), by
    )
    return double_counted.withColumn("positives", shiftright("positives", 1))


def auroc_of_counts(counts: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Compute `auroc` from pre-aggregated rows, each with `positives` and `negatives` counts for one score.

    Pairs are counted within narrow score bands, then hierarchically across adjacent bands. The bands are
    derived from the range of a double rather than from the data, so every sort is bounded in size and the
    input is read only once. Each task keeps state for each of its distinct scores, so this is best suited
    to low-cardinality scores.
    """
    positives = col("positives")
    negatives = col("negatives")
    cells = _sum_by_score(counts, by, score).withColumn(
        "wins", positives.cast("double") * negatives / 2
    )
    cells = _merge_bands(
        cells, by, log_band(col("position"), _BANDS_PER_OCTAVE) - _LOWEST_BAND
    )
    for bits in _BITS_PER_MERGE:
        cells = _merge_bands(cells, by, shiftright("position", bits))
    return _auroc_from_cells(cells, by)


def roc_points(
    scored: DataFrame, score: str = "margin", label: str = "label"
) -> DataFrame:
    """Return one ROC and precision curve point per distinct score, numbered in descending score order."""
    points, totals = _cumulative_counts(scored, score, label)
    true_positives = col("true_positives")
    false_positives = col("false_positives")
    return points.select(
        "point_no",
        col("position").alias(score),
        true_positives,
        false_positives,
        try_divide(true_positives, lit(totals["true_positives"])).alias("tpr"),
        try_divide(false_positives, lit(totals["false_positives"])).alias("fpr"),
        (true_positives / (true_positives + false_positives)).alias("precision_rate"),
    )


def auroc_interval(
    scored: DataFrame,
    score: str = "margin",
    label: str = "label",
    confidence: float = 0.95,
) -> DataFrame:
    """Return one row with `auroc`, `ci_low` and `ci_high`, all null if either class has fewer than two rows.

    The standard error follows DeLong, DeLong and Clarke-Pearson (1988). It is computed from each row's
    placement value, the fraction of the other class that scores lower, and requires no resampling.
    """
    points, totals = _cumulative_counts(scored, score, label)
    positives = totals["true_positives"]
    negatives = totals["false_positives"]

    def placement_moments(
        class_col: str,
        class_total: int,
        other_col: str,
        other_cumsum_col: str,
        other_total: int,
    ):
        others_below = other_total - col(other_cumsum_col) + col(other_col) / 2
        placement = try_divide(others_below, lit(other_total))
        mean = try_divide(F.sum(col(class_col) * placement), lit(class_total))
        mean_square = try_divide(
            F.sum(col(class_col) * placement * placement), lit(class_total)
        )
        return mean, try_divide(
            greatest(mean_square - mean * mean, lit(0.0)), lit(class_total - 1)
        )

    auc, positive_variance = placement_moments(
        "positives", positives, "negatives", "false_positives", negatives
    )
    _, negative_variance = placement_moments(
        "negatives", negatives, "positives", "true_positives", positives
    )
    half_width = NormalDist().inv_cdf(0.5 + confidence / 2) * sqrt(
        positive_variance + negative_variance
    )
    is_defined = lit(min(positives, negatives) >= 2)
    return points.agg(
        when(is_defined, auc).alias("auroc"),
        when(is_defined, greatest(auc - half_width, lit(0.0))).alias("ci_low"),
        when(is_defined, least(auc + half_width, lit(1.0))).alias("ci_high"),
    )


def _labelled_counts(scored: DataFrame, label: str) -> DataFrame:
    is_positive = col(label).eqNullSafe(1).cast("int")
    return scored.withColumns({"positives": is_positive, "negatives": 1 - is_positive})


def _sum_by_score(counts: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    return (
        drop_incomplete(counts, [score])
        .groupBy(*by, col(score).cast("double").alias("position"))
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )


def _cumulative_counts(
    scored: DataFrame, score: str, label: str
) -> tuple[DataFrame, dict[str, int]]:
    return running_totals(
        _sum_by_score(_labelled_counts(scored, label), (), score),
        order=[desc("position")],
        totals={
            "point_no": lit(1),
            "true_positives": col("positives"),
            "false_positives": col("negatives"),
        },
    )


def _merge_bands(cells: DataFrame, by: Sequence[str], band: Column) -> DataFrame:
    """Merge the partial aggregates (cells) in each band, adding concordant pairs across its cells to `wins`."""
    preceding = (
        Window.partitionBy(*by, "band")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("negatives").over(preceding), lit(0)).cast(
        "double"
    )
    return (
        cells.withColumn("band", band)
        .withColumn("wins", col("wins") + col("positives") * negatives_below)
        .groupBy(*by, "band")
        .agg(*[F.sum(name).alias(name) for name in ("positives", "negatives", "wins")])
        .withColumnRenamed("band", "position")
    )


def _auroc_from_cells(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's counts and AUROC from its fully merged cell. Always returns a row if `by` is empty."""
    positives = col("positives")
    negatives = col("negatives")
    if not by:
        cells = cells.agg(
            *[coalesce(F.sum(name), lit(0)).alias(name) for name in cells.columns[1:]]
        )
    auc = try_divide(col("wins"), positives.cast("double") * negatives)
    return cells.select(*by, positives, negatives, auc.alias("auroc"))
