"""Temporal joins that avoid nested loop joins and never shuffle all of a key's rows to one task.

Timestamps have no time zone. A null join key or timestamp never matches.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    desc,
    explode,
    length,
    lit,
    sequence,
    struct,
    when,
)

from tarmac.functions.times import MICROSECOND, epoch_micros, floor_div, period_number
from tarmac.operators.cleaning import drop_incomplete
from tarmac.operators.lookup import Lookup

BUCKET = timedelta(hours=1)

# Bin width grows by a factor of 2 ** _BITS_PER_LEVEL at each level.
_BITS_PER_LEVEL = 6


@dataclass(frozen=True)
class TrailingWindow:
    """Named expressions to sum over the events in a lookback window of length `span`."""

    span: timedelta
    sums: Mapping[str, Column]


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    ts_col: str,
    order: Sequence[str],
    trailing: TrailingWindow | None = None,
    bucket: timedelta = BUCKET,
) -> DataFrame:
    """Join each row to the latest event and trailing sums for its key, strictly before its `ts_col` timestamp.

    `order` lists the event time column followed by any tiebreakers. The `latest` struct holds the most recent
    prior event, regardless of age, without its key columns; it is null if there is none. Each `trailing` sum
    adds a column, which is null if no event falls within the span.

    Time is bucketed, and each (key, bucket) is sorted independently, with one row per distinct timestamp.
    State from earlier buckets is carried forward through a table with one row per bucket. Sums are computed
    without subtraction, so an extreme value only affects rows whose window includes it.
    """
    trailing = trailing or TrailingWindow(bucket, {})
    if trailing.span % bucket or trailing.span < bucket:
        raise ValueError(
            f"the span {trailing.span} must be a whole number of buckets of {bucket}"
        )
    sum_cols = list(trailing.sums)
    bucket_keys = [*on, "_bucket"]
    timeline = _build_timeline(df, events, on, ts_col, order, trailing).withColumn(
        "_bucket", period_number(col(ts_col), bucket)
    )
    event_aggs = [
        F.max("latest").alias("latest"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]

    key_window = Window.partitionBy(*on).orderBy("_bucket")
    full_buckets = trailing.span // bucket - 1
    lookback = key_window.rangeBetween(-max(full_buckets, 1), -1)
    carryover = timeline.groupBy(*bucket_keys).agg(*event_aggs)
    carryover = carryover.select(
        *bucket_keys,
        F.max("latest")
        .over(key_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carried"),
        *(
            when(lit(full_buckets > 0), F.sum(name).over(lookback)).alias(
                f"_carried_{name}"
            )
            for name in sum_cols
        ),
    )

    expiry_aggs = (
        F.sum(f"_leaving_{name}").alias(f"_leaving_{name}") for name in sum_cols
    )
    by_time = timeline.groupBy(*bucket_keys, ts_col).agg(
        F.max("_asked").alias("_asked"), *event_aggs, *expiry_aggs
    )
    preceding = (
        Window.partitionBy(*bucket_keys)
        .orderBy(ts_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    at_or_after = (
        Window.partitionBy(*bucket_keys)
        .orderBy(desc(ts_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_trailing_sum(name: str) -> Column:
        """Sum the end of the window's oldest bucket, any full buckets, and the start of the current bucket."""
        parts = (
            F.sum(f"_leaving_{name}").over(at_or_after),
            col(f"_carried_{name}"),
            F.sum(name).over(preceding),
        )
        return when(
            coalesce(*parts).isNotNull(), sum(coalesce(part, lit(0)) for part in parts)
        ).alias(name)

    latest = coalesce(F.max("latest").over(preceding), "_carried").alias("latest")
    state = by_time.join(carryover, bucket_keys).select(
        *on, ts_col, "_asked", latest, *map(build_trailing_sum, sum_cols)
    )
    return df.join(state.filter("_asked"), [*on, ts_col], "left").select(
        *df.columns, "latest", *sum_cols
    )


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    ts_col: str,
    start: str,
    end: str,
    bucket: timedelta = BUCKET,
) -> DataFrame:
    """Join each point to every interval with the same key whose range [`start`, `end`) contains it.

    Both sides are binned by time and joined on key and bin. Each interval uses the smallest bin width that
    covers it in at most 65 bins, so its cost is bounded regardless of length. Each point is replicated once per
    width in use. Both inputs are read more than once, so they should be cheap to compute or materialised. They
    must not share any column names other than the join keys.
    """
    min_width = bucket // MICROSECOND
    first_us = epoch_micros(col(start))
    last_us = epoch_micros(col(end)) - 1
    level = floor_div(
        length(F.bin(floor_div(last_us - first_us, min_width))) - 1, _BITS_PER_LEVEL
    )
    width = call_function(
        "shiftleft",
        lit(min_width).cast("bigint"),
        (_BITS_PER_LEVEL * level).cast("int"),
    )
    valid_intervals = (
        drop_incomplete(intervals, on)
        .filter(col(start) < col(end))
        .withColumn("_width", width)
    )
    widths = [
        bin_width
        for (bin_width,) in valid_intervals.select("_width").distinct().collect()
    ] or [min_width]

    bins = sequence(
        floor_div(first_us, col("_width")), floor_div(last_us, col("_width"))
    )
    binned = drop_incomplete(points, [*on, ts_col]).withColumn(
        "_width", explode(lit(widths).cast("array<bigint>"))
    )
    binned = binned.withColumn(
        "_bin", floor_div(epoch_micros(col(ts_col)), col("_width"))
    )
    joined = Lookup.measured(valid_intervals.withColumn("_bin", explode(bins))).attach(
        binned, [*on, "_width", "_bin"]
    )
    return joined.filter((col(start) <= col(ts_col)) & (col(ts_col) < col(end))).drop(
        "_width", "_bin"
    )


def _build_timeline(
    df: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    ts_col: str,
    order: Sequence[str],
    trailing: TrailingWindow,
) -> DataFrame:
    """Union the query times, event times and expiry times (the last time an event is in the trailing window)."""
    events, event_time = drop_incomplete(events, [*on, order[0]]), col(order[0])
    latest = struct(
        *order, *(name for name in events.columns if name not in (*on, *order))
    ).alias("latest")
    sums = trailing.sums.items()
    timeline = drop_incomplete(df, [*on, ts_col]).select(
        *on, ts_col, lit(True).alias("_asked")
    )
    event_rows = events.select(
        *on,
        event_time.alias(ts_col),
        latest,
        *(value.alias(name) for name, value in sums),
    )
    timeline = timeline.unionByName(event_rows, allowMissingColumns=True)
    if not sums:
        return timeline
    expiry_time = (event_time + lit(trailing.span)).alias(ts_col)
    expiry_rows = events.select(
        *on, expiry_time, *(value.alias(f"_leaving_{name}") for name, value in sums)
    )
    return timeline.unionByName(expiry_rows, allowMissingColumns=True)
