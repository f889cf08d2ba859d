"""Stateful streaming operators that emit each row once, when it is final, and then evict its state.

Timestamps are timezone-naive UTC. The watermark is the maximum event time seen minus the allowed lateness.
Rows are deduplicated or pre-aggregated per window before they reach a key's state, so hot keys do not cause skew.
"""

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tarmac.functions.times import (
    MICROSECOND,
    epoch_micros,
    from_epoch_micros,
    format_interval,
    period_number,
)
from tarmac.operators.cusum import AlarmRule
from tarmac.streaming.runner import deduplicate_by_key

HOUR = timedelta(hours=1)
DRIFT, SILENCE = "drift", "silence"


def find_unanswered_requests(
    requests: DataFrame,
    responses: DataFrame,
    key: str,
    lookback: timedelta,
    lateness: timedelta,
    period: timedelta = HOUR,
) -> DataFrame:
    """Emit each request once if no response with its key has a `sent_at` within `lookback` before its `due_at`.

    Both timestamps are rounded down to a `period`, so the state holds at most one response per key and period.
    A request is emitted when the response watermark reaches its deadline, and a response is evicted `lookback`
    after it was sent. Either side may arrive first. Rows behind the watermark, or with a null key or timestamp,
    are dropped.
    """
    # Spark uses the minimum of the two watermarks, which would stall after a restart until the next request. So
    # response times also advance the request watermark, as null-key heartbeats dropped only after deduplication.
    heartbeats = responses.select(col("sent_at").alias("due_at"))
    watermarked = _with_window_watermark(
        requests.unionByName(heartbeats, allowMissingColumns=True),
        "due_at",
        "_due",
        period,
        lateness,
    )
    pending = deduplicate_by_key(
        watermarked.withColumn("_request", struct(key)), "_request", "_due"
    ).dropna(subset=key)
    answered = deduplicate_by_key(
        _with_window_watermark(
            responses.select(key, "sent_at"), "sent_at", "_sent", period, lateness
        ),
        key,
        "_sent",
    )
    answered = answered.select(col(key).alias("_answered"), "_sent")
    in_lookback = (col("_sent") < col("_due")) & (
        col("_sent") >= col("_due") - lit(lookback)
    )
    joined = pending.join(
        answered, (col(key) == col("_answered")) & in_lookback, "left"
    )
    return joined.where(col("_answered").isNull()).select(*requests.columns)


def aggregate_closed_windows(
    events: DataFrame,
    key: str,
    id_col: str,
    time_col: str,
    value_col: str,
    lateness: timedelta,
    period: timedelta = HOUR,
) -> DataFrame:
    """Emit (key, starts_at, events, total) per key and tumbling window, once the watermark reaches the window end.

    Events are deduplicated by id. Events behind the watermark, or with a null id or timestamp, are dropped.
    """
    deduped = deduplicate_by_key(
        _with_window_watermark(events, time_col, "_period", period, lateness),
        id_col,
        "_period",
    )
    totals = deduped.groupBy(key, window("_period", format_interval(period)))
    totals = totals.agg(count("*").alias("events"), F.sum(value_col).alias("total"))
    return totals.select(
        key,
        from_epoch_micros(unix_micros("window.start")).alias("starts_at"),
        "events",
        "total",
    )


def detect_drift_and_inactivity(
    windows: DataFrame,
    key: str,
    rule: AlarmRule,
    idle_timeout: timedelta,
    period: timedelta = HOUR,
) -> DataFrame:
    """Emit (key, kind, since, raised_at, events, level) notices from the output of `aggregate_closed_windows`.

    Each window adds its total, minus the rule's slack per event, to the key's CUSUM `level`, which is floored at 0.
    Reaching the limit emits a `DRIFT` notice covering the events `since` the level was last 0, and resets the level.

    A key with no events for `idle_timeout` emits a `SILENCE` notice with its event count since it last became
    active, and its state is cleared. An event-time timeout handles keys that never reappear, so only active keys
    hold state. Windows close in order, and the result does not depend on micro-batch boundaries.
    """
    # Capture only primitives in the closure, so that executors do not need this library installed.
    slack = rule.slack
    limit = rule.limit
    period_us = period // MICROSECOND
    timeout_us = idle_timeout // MICROSECOND
    columns = [key, "kind", "since", "raised_at", "events", "level"]

    def update_state(
        group_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        last_window_end, event_count, level, drift_start, drift_events = (
            state.get if state.exists else (0, 0, 0.0, 0, 0)
        )
        notices = []
        if state.hasTimedOut:
            notices.append(
                (
                    SILENCE,
                    last_window_end,
                    last_window_end + timeout_us,
                    event_count,
                    level,
                )
            )
            state.remove()
        else:
            sorted_windows = pd.concat(batches).sort_values("start")[
                ["start", "events", "total"]
            ]
            for start, events, total in sorted_windows.itertuples(index=False):
                if event_count and start >= last_window_end + timeout_us:
                    notices.append(
                        (
                            SILENCE,
                            last_window_end,
                            last_window_end + timeout_us,
                            event_count,
                            level,
                        )
                    )
                    event_count, level = 0, 0.0
                if level == 0:
                    drift_start, drift_events = start, 0
                last_window_end = start + period_us
                event_count = event_count + events
                drift_events = drift_events + events
                level = max(0.0, level + total - slack * events)
                if level >= limit:
                    notices.append(
                        (DRIFT, drift_start, last_window_end, drift_events, level)
                    )
                    level = 0.0
            state.update(
                (last_window_end, event_count, level, drift_start, drift_events)
            )
            # The timeout timestamp is in milliseconds and fires only once the watermark exceeds it.
            state.setTimeoutTimestamp((last_window_end + timeout_us - 1) // 1_000)
        if notices:
            yield pd.DataFrame(
                [(*group_key, *notice) for notice in notices], columns=columns
            )

    watermarked = _with_window_watermark(
        windows, "starts_at", "_period", period, timedelta(0)
    )
    watermarked = watermarked.select(
        key, "_period", epoch_micros(col("starts_at")).alias("start"), "events", "total"
    )
    notices = watermarked.groupBy(key).applyInPandasWithState(
        update_state,
        f"`{key}` {dict(windows.dtypes)[key]}, kind string, since long, raised_at long, events long, level double",
        "heard_until long, heard long, level double, since long, rising long",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return notices.withColumns(
        {name: from_epoch_micros(col(name)) for name in ("since", "raised_at")}
    )


def _with_window_watermark(
    stream: DataFrame,
    time_col: str,
    output_col: str,
    period: timedelta,
    lateness: timedelta,
) -> DataFrame:
    """Drop rows with a null `time_col`, and add each row's window start as the watermarked column `output_col`."""
    start = timestamp_micros(
        period_number(col(time_col), period) * (period // MICROSECOND)
    )
    return (
        stream.where(col(time_col).isNotNull())
        .withColumn(output_col, start)
        .withWatermark(output_col, format_interval(lateness))
    )
