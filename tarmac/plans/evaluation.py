"""Model evaluation metrics for scored flights: rows with a `margin`, a `probability` and a label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
)

from tarmac.functions.logistic import log_loss
from tarmac.models.features import FLIGHT_FEATURES, LABEL, stack_categories
from tarmac.models.linear import LinearModels
from tarmac.models.store import FAILED, PASSED
from tarmac.operators.ranking import running_totals
from tarmac.operators.reshaping import fill_missing_keys, stack
from tarmac.operators.roc import auroc, auroc_of_counts
from tarmac.plans.figures import is_late
from tarmac.workspace import create_local_dataframe

# Minimum AUROC required to release a model. Random guessing and any constant model score exactly 0.5.
MIN_AUROC = 0.5

CUT_OFF_PERCENTS = range(5, 100, 5)
HISTORY_DAYS = (1, 7, 28, 365)

# Departure delay is included to demonstrate target leakage: it is not known at prediction time.
BASELINE_SCORES = (*FLIGHT_FEATURES.numeric, "dep_delay")


def quality_gate(scored_df: DataFrame, threshold: float = MIN_AUROC) -> DataFrame:
    """Return a single row with `test_rows`, the exact `auroc` and the quality gate `status`."""
    return auroc(scored_df).select(
        _rows().alias("test_rows"), "auroc", _gate_status(threshold)
    )


def quality_gate_per_model(
    models: LinearModels, test_df: DataFrame, threshold: float = MIN_AUROC
) -> DataFrame:
    """Evaluate the quality gate for every model in a single scan of the test set."""
    metrics = fill_missing_keys(
        models.listing(),
        auroc(models.score(test_df), [models.key]),
        ["positives", "negatives"],
    )
    return metrics.select(
        models.key,
        col("positives").alias("late_rows"),
        col("negatives").alias("other_rows"),
        "auroc",
        _gate_status(threshold),
    )


def compare_models(models: LinearModels, test_df: DataFrame) -> DataFrame:
    """Compute each model's log loss, Brier score, accuracy and count of predictions changed from the previous model.

    Each row is scored by a model and its predecessor in the same pass, which avoids a join on the row id.
    """
    model_pairs = [
        {models.key: models.literal(name), "predecessor": models.literal(predecessor)}
        for name, predecessor in zip(models.names, [None, *models.names], strict=False)
    ]
    paired_df = stack(models.features.scorable(test_df), test_df.columns, model_pairs)
    scored_df = models.add_margin(
        models.score_assigned(paired_df), "predecessor", into="earlier_margin"
    )
    margin = col("margin")
    is_positive = _is_late_label()
    error = col("probability") - is_positive.cast("double")
    metrics = scored_df.groupBy(models.key).agg(
        avg(log_loss(margin, is_positive)).alias("log_loss"),
        avg(error * error).alias("brier"),
        avg(((margin > 0) == is_positive).cast("double")).alias("accuracy"),
        F.sum(((margin > 0) != (col("earlier_margin") > 0)).cast("int")).alias(
            "flipped_rows"
        ),
    )
    return fill_missing_keys(models.listing(), metrics, [])


def segment_auroc(scored_df: DataFrame) -> DataFrame:
    """Compute AUROC per carrier and per origin to identify segments where the model ranks poorly."""
    segments = auroc(
        stack_categories(scored_df, FLIGHT_FEATURES, "margin", LABEL),
        ["feature", "category"],
    )
    return segments.select(
        "feature",
        "category",
        _rows().alias("test_rows"),
        col("positives").alias("late_rows"),
        "auroc",
    )


def column_baselines(
    clean_df: DataFrame, score_cols: Sequence[str] = BASELINE_SCORES
) -> DataFrame:
    """Compute baseline AUROC using each column as the score, skipping missing values. Higher values predict late."""
    projections = [
        {"score_name": lit(name), "score": col(name).cast("double")}
        for name in score_cols
    ]
    stacked_df = stack(
        clean_df.withColumn(LABEL, is_late().cast("int")), [LABEL], projections
    )
    # Unlike a model's margin, these columns have low cardinality, so pre-aggregating leaves few rows to sort.
    label = col(LABEL).eqNullSafe(1).cast("int")
    counts = stacked_df.withColumns({"positives": label, "negatives": 1 - label})
    names_df = create_local_dataframe(
        clean_df.sparkSession, [(name,) for name in score_cols], "score_name string"
    )
    metrics = fill_missing_keys(
        names_df,
        auroc_of_counts(counts, ["score_name"], "score"),
        ["positives", "negatives"],
    )
    return metrics.select(
        "score_name",
        _rows().alias("scored_rows"),
        col("positives").alias("late_rows"),
        "auroc",
    )


def history_baselines(
    clean_df: DataFrame, lookback_days: Sequence[int] = HISTORY_DAYS
) -> DataFrame:
    """Compute baseline AUROC using the trailing late rate of each flight's carrier or origin as the score.

    The lookback window excludes the flight's own day to prevent leakage. Flights with no date, or with
    no history in the window, are not scored. All flights in a category on the same day share a score,
    so they are aggregated once and never joined to their history.
    """
    dated_df = clean_df.filter(col("flight_date").isNotNull()).withColumn(
        "late", is_late()
    )
    daily_counts = (
        stack_categories(dated_df, FLIGHT_FEATURES, "flight_date", "late")
        .groupBy("feature", "category", unix_date("flight_date").alias("day"))
        .agg(
            count_if("late").alias("positives"),
            count_if(~col("late")).alias("negatives"),
        )
    )
    window = Window.partitionBy("feature", "category").orderBy("day")

    def trailing_sum(value: Column, days: int) -> Column:
        """Sum the preceding days as a difference of running sums, since Spark recomputes a sliding frame per row."""
        end_sum, start_sum = (
            F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, -n))
            for n in (1, days + 1)
        )
        return end_sum - coalesce(start_sum, lit(0))

    late_count = col("positives")
    late_rates = {
        f"share_{days}": try_divide(
            trailing_sum(late_count, days), trailing_sum(_rows(), days)
        )
        for days in lookback_days
    }
    projections = [
        {"history_days": lit(days), "score": col(f"share_{days}")}
        for days in lookback_days
    ]
    scored_df = stack(
        daily_counts.withColumns(late_rates),
        ["feature", "positives", "negatives"],
        projections,
    )
    return auroc_of_counts(scored_df, ["feature", "history_days"], "score").select(
        "feature",
        "history_days",
        _rows().alias("scored_rows"),
        late_count.alias("late_rows"),
        "auroc",
    )


def confusion_by_cut_off(
    scored_df: DataFrame, percents: Sequence[int] = CUT_OFF_PERCENTS
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 when predicting late above each probability threshold."""
    is_positive = _is_late_label()
    count_exprs = [
        count_if(is_positive).alias("late"),
        count_if(~is_positive).alias("other"),
    ]
    for pct in percents:
        predicted_late = col("probability") > pct / 100
        count_exprs += [
            count_if(predicted_late & is_positive).alias(f"tp_{pct}"),
            count_if(predicted_late & ~is_positive).alias(f"fp_{pct}"),
        ]
    projections = [
        {"threshold_pct": lit(pct), "tp": col(f"tp_{pct}"), "fp": col(f"fp_{pct}")}
        for pct in percents
    ]
    tp, fp = col("tp"), col("fp")
    fn, tn = col("late") - tp, col("other") - fp
    return stack(scored_df.agg(*count_exprs), ["late", "other"], projections).select(
        "threshold_pct",
        tp,
        fp,
        fn.alias("fn"),
        tn.alias("tn"),
        try_divide(tp, tp + fp).alias("precision_rate"),
        try_divide(tp, tp + fn).alias("recall_rate"),
        try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def calibration(scored_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute predicted and observed late rates and lift in equal-frequency bins, highest risk first.

    Ties in the margin are broken by `flight_id`. Duplicates of a flight are ranked as one run of
    consecutive positions, which is then split across the bins it overlaps.
    """
    run_length = col("copies")
    label = col("late").cast("int")
    by_flight = scored_df.groupBy(
        "margin", "flight_id", "probability", _is_late_label().alias("late")
    )
    runs, totals = running_totals(
        by_flight.agg(count("*").alias("copies")),
        order=[desc("margin"), col("flight_id"), col("late")],
        totals={"run_end": run_length, "late_so_far": run_length * label},
    )
    row_count = max(totals["run_end"], 1)

    def bin_index(position_sql: str) -> Column:
        return expr(f"({position_sql}) * {num_bins} div {row_count}")

    def bin_start(bin_sql: str) -> Column:
        return expr(f"(({bin_sql}) * {row_count} + {num_bins - 1}) div {num_bins}")

    overlapping_bins = explode(
        sequence(bin_index("run_end - copies"), bin_index("run_end - 1"))
    )
    run_start = col("run_end") - run_length
    run_end = col("run_end")
    overlap_size = least(run_end, bin_start("group + 1")) - greatest(
        run_start, bin_start("group")
    )
    bin_size = F.sum("share")
    late_rows = F.sum(col("share") * label)
    return (
        runs.withColumn("group", overlapping_bins)
        .withColumn("share", overlap_size)
        .filter(col("share") > 0)
        .groupBy((col("group") + 1).cast("int").alias("decile"))
        .agg(
            bin_size.alias("test_rows"),
            late_rows.alias("late_rows"),
            (F.sum(col("share") * col("probability")) / bin_size).alias(
                "mean_probability"
            ),
            (late_rows / bin_size).alias("late_rate"),
            try_divide(
                late_rows / bin_size, lit(totals["late_so_far"] / row_count)
            ).alias("lift"),
        )
    )


def _gate_status(threshold: float) -> Column:
    """Return the gate status. A null AUROC fails, so a model cannot be released on a test set missing a class."""
    return when(col("auroc") >= threshold, PASSED).otherwise(FAILED).alias("status")


def _is_late_label() -> Column:
    return col(LABEL).eqNullSafe(1)


def _rows() -> Column:
    return col("positives") + col("negatives")
