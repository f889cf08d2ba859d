"""Exact, parallel computation of cumulative sum (CUSUM) alarms over long ordered series.

Each level depends on the previous one, but the dependency ends whenever the level drops to zero or an alarm
resets it. Each series is therefore split into runs of consecutive rows, evaluated in parallel from an assumed
opening level. Runs whose opening level differs from the previous run's closing level are recomputed until
convergence. This usually takes one extra iteration, and at worst one per run for a series that never resets.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    expr,
    first,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from tarmac.workspace import materialise

OPENING = "opening_level"
RUN_ROWS = 1 << 14


@dataclass(frozen=True)
class AlarmRule:
    """Each value sets the level to max(0, level + value - slack). Reaching `limit` raises an alarm and resets it to 0."""

    slack: float
    limit: float


class Cusum(NamedTuple):
    """The result of a CUSUM computation.

    `periods` has one row per key and period, with its `rows` and `alarms` counts and its closing `level`.
    `alarms` has the key and ordering columns of each row that raised an alarm.
    """

    periods: DataFrame
    alarms: DataFrame


def cusum(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_col: str,
    rule: AlarmRule,
    rows_per_run: int = RUN_ROWS,
) -> Cusum:
    """Compute the CUSUM levels and alarms for each key.

    `order_by` must be unique within a key, and its first column is the period, such as the day. Levels carry
    over between periods. They start at 0, or at the value of the `OPENING` column if present, which must be
    constant within a key. Keys and values must be non-null. At most `rows_per_run` rows are collected per group.
    """
    period_col = order_by[0]
    runs_df = materialise(_runs(df, key, order_by, value_col, rows_per_run))
    evaluated_df = materialise(_evaluate_runs(runs_df, key, period_col, rule))
    while not (stale_df := _find_stale_runs(evaluated_df, key)).isEmpty():
        recomputed_df = _evaluate_runs(
            runs_df.drop(OPENING).join(stale_df, [key, "run"]), key, period_col, rule
        )
        evaluated_df = materialise(
            evaluated_df.join(stale_df, [key, "run"], "left_anti").unionByName(
                recomputed_df
            )
        )
    run_periods_df = evaluated_df.select(key, "run", inline("periods"))
    periods_df = run_periods_df.groupBy(key, period_col).agg(
        F.sum("rows").alias("rows"),
        F.sum(size("alarms")).alias("alarms"),
        max_by("level", "run").alias("level"),
    )
    return Cusum(periods_df, run_periods_df.select(key, inline("alarms")))


def _runs(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str, rows_per_run: int
) -> DataFrame:
    """Return one row per key and `run`, with its sorted steps grouped by period. Run IDs increase along the series."""
    period_col = order_by[0]
    opening_level = col(OPENING) if OPENING in df.columns else lit(0.0)
    step = struct(
        struct(*order_by).alias("row"), col(value_col).cast("double").alias("value")
    )
    return (
        df.repartitionByRange(key, *order_by)
        .sortWithinPartitions(key, *order_by)
        .withColumn("run", expr(f"monotonically_increasing_id() div {rows_per_run}"))
        .repartition(key, "run")
        .groupBy(key, "run", period_col)
        .agg(
            first(opening_level).alias(OPENING),
            sort_array(collect_list(step)).alias("steps"),
        )
        .groupBy(key, "run")
        .agg(
            first(OPENING).alias(OPENING),
            sort_array(collect_list(struct(period_col, "steps"))).alias("periods"),
        )
    )


def _evaluate_runs(
    runs_df: DataFrame, key: str, period_col: str, rule: AlarmRule
) -> DataFrame:
    """Compute each run's `closing` level from its opening level, along with per-period row counts, levels and alarms."""
    period_schema = runs_df.schema["periods"].dataType.elementType
    alarms_type = f"array<{period_schema['steps'].dataType.elementType['row'].dataType.simpleString()}>"
    summary_type = f"struct<{period_schema[period_col].simpleString()}, rows: int, level: double, alarms: {alarms_type}>"

    def make_state(level: Column, results: Column) -> Column:
        return struct(level.alias("level"), results.alias("so_far"))

    def merge_step(acc: Column, step: Column) -> Column:
        level = greatest(acc["level"] + step["value"] - rule.slack, lit(0.0))
        alarms = acc["so_far"]
        alarm_state = make_state(lit(0.0), concat(alarms, array(step["row"])))
        return when(level >= rule.limit, alarm_state).otherwise(
            make_state(level, alarms)
        )

    def merge_period(acc: Column, period: Column) -> Column:
        def finish(state: Column) -> Column:
            summary = struct(
                period[period_col],
                size(period["steps"]),
                state["level"],
                state["so_far"],
            ).cast(summary_type)
            return make_state(state["level"], concat(acc["so_far"], array(summary)))

        return aggregate(
            period["steps"],
            make_state(acc["level"], array().cast(alarms_type)),
            merge_step,
            finish,
        )

    final_state = aggregate(
        "periods",
        make_state(col(OPENING), array().cast(f"array<{summary_type}>")),
        merge_period,
    )
    return runs_df.select(
        key, "run", OPENING, inline(array(final_state)).alias("closing", "periods")
    )


def _find_stale_runs(evaluated_df: DataFrame, key: str) -> DataFrame:
    """Return runs whose opening level differs from the previous run's closing level, with `OPENING` corrected."""
    previous_closing = lag("closing").over(Window.partitionBy(key).orderBy("run"))
    runs_df = evaluated_df.select(
        key, "run", col(OPENING).alias("guess"), previous_closing.alias(OPENING)
    )
    return runs_df.filter(col("guess") != col(OPENING)).drop("guess")
