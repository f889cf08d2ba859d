"""Airport disruption metrics from the message feed: recent departure delays and incident sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    lit,
    make_dt_interval,
    struct,
)

from tarmac.functions.parsing import clock_hour, lenient_float
from tarmac.functions.times import period_number
from tarmac.operators.temporal import TrailingWindow, as_of_join, interval_join
from tarmac.plans.cleaning import flight_date
from tarmac.plans.corrections import MESSAGE_ORDER
from tarmac.plans.figures import is_cancelled
from tarmac.schemas import LATE_THRESHOLD_MINUTES

# Incidents less than this far apart belong to the same session, which ends this long after its last incident.
SESSION_GAP = timedelta(minutes=60)


def is_sent_promptly() -> Column:
    """Return whether a message was sent on its flight date or the following day."""
    return datediff(col("sent_at").cast("date"), flight_date()).between(0, 1)


def fresh_messages(feed: DataFrame) -> DataFrame:
    """Filter the feed to messages about current airport conditions and parse `dep_delay`. Supports streaming.

    Keeps messages that have an origin, are not withdrawals, and were sent on the flight date or the following day.
    This excludes late-arriving corrections. Duplicates and superseded messages are retained.
    """
    fresh_df = feed.filter(
        is_sent_promptly()
        & col("origin").isNotNull()
        & ~col("withdrawn").eqNullSafe(True)
    )
    return fresh_df.select(
        "origin",
        *MESSAGE_ORDER,
        "cancelled",
        lenient_float(col("dep_delay")).alias("dep_delay")
    )


def delays_as_of_publication(schedule: DataFrame, feed: DataFrame) -> DataFrame:
    """Build point-in-time departure delay features for each scheduled flight's origin.

    Returns the latest report and its age in whole seconds (null if there is none), plus the report count and mean
    delay over the trailing 24 hours. Only reports sent strictly before the flight was published are used, so later
    messages cannot change a row or leak future data into training.
    """
    reports = (
        fresh_messages(feed)
        .filter(col("dep_delay").isNotNull())
        .drop("cancelled")
        .distinct()
    )
    window_24h = TrailingWindow(
        timedelta(hours=24),
        {"reports": lit(1), "delay_sum": col("dep_delay").cast("double")},
    )
    flights = schedule.select("flight_id", "origin", "published_at")
    joined_df = as_of_join(
        flights, reports, ["origin"], "published_at", MESSAGE_ORDER, window_24h
    )
    features = joined_df.select(
        "flight_id",
        col("latest.message_id").alias("last_message_id"),
        col("latest.dep_delay").alias("last_dep_delay"),
        expr("(published_at - latest.sent_at) div INTERVAL 1 SECOND").alias(
            "age_seconds"
        ),
        coalesce("reports", lit(0)).alias("reports_24h"),
        (col("delay_sum") / col("reports")).alias("avg_dep_delay_24h"),
    )
    return features.distinct()


def incidents(feed: DataFrame) -> DataFrame:
    """Return (origin, sent_at, message_id) for fresh cancellation or late departure messages. Supports streaming."""
    is_incident = is_cancelled() | (col("dep_delay") > LATE_THRESHOLD_MINUTES)
    return fresh_messages(feed).filter(is_incident).select("origin", *MESSAGE_ORDER)


def incident_periods(
    distinct_incidents: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate the `first` and `last` incident and the incident count per origin and `period`. Supports streaming.

    A period is a tumbling window as long as the session gap, so all its incidents belong to the same session.
    The output is bounded at one row per airport and period, regardless of incident volume.
    """
    message = struct(*MESSAGE_ORDER)
    by_period = distinct_incidents.groupBy(
        "origin", period_number(col("sent_at"), gap).alias("period")
    )
    return by_period.agg(
        F.min(message).alias("first"),
        F.max(message).alias("last"),
        count("*").alias("incidents"),
    )


def sessionise_incidents(periods: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge `incident_periods` into sessions with first and last message ids, incident count, start and end."""
    origin_window = Window.partitionBy("origin").orderBy("period")
    is_same_session = col("first.sent_at") < lag("last.sent_at").over(
        origin_window
    ) + lit(gap)
    sessionised_df = periods.withColumn("opens", ~is_same_session.eqNullSafe(True))
    sessionised_df = sessionised_df.withColumn(
        "spell", count_if("opens").over(origin_window)
    )
    return (
        sessionised_df.groupBy("origin", "spell")
        .agg(
            F.min("first")["message_id"].alias("first_message_id"),
            F.max("last")["message_id"].alias("last_message_id"),
            F.sum("incidents").alias("incidents"),
            F.min("first.sent_at").alias("starts_at"),
            (F.max("last.sent_at") + lit(gap)).alias("ends_at"),
        )
        .drop("spell")
    )


def count_scheduled_departures(schedule: DataFrame) -> DataFrame:
    """Count distinct `flights` per origin and scheduled departure minute (`due_at`)."""
    departures = (
        schedule.select("flight_id", "origin", _departure_time().alias("due_at"))
        .dropna()
        .distinct()
    )
    return departures.groupBy("origin", "due_at").agg(count("*").alias("flights"))


def with_scheduled_flights(
    stored_sessions: DataFrame, departures: DataFrame
) -> DataFrame:
    """Add `scheduled_flights`, the sum of `count_scheduled_departures` for each session's origin and interval."""
    intervals = stored_sessions.select(
        "first_message_id", "origin", "starts_at", "ends_at"
    )
    matched_df = interval_join(
        departures, intervals, ["origin"], "due_at", "starts_at", "ends_at"
    )
    counts = matched_df.groupBy("first_message_id").agg(
        F.sum("flights").alias("scheduled_flights")
    )
    return stored_sessions.join(counts, "first_message_id", "left").fillna(
        {"scheduled_flights": 0}
    )


def _departure_time() -> Column:
    """Return the scheduled timestamp, or null if the date or time is invalid. 2400 maps to 00:00 on the same day."""
    hhmm = col("crs_dep_time")
    return flight_date().cast("timestamp_ntz") + make_dt_interval(
        hours=clock_hour(hhmm), mins=hhmm % 100
    )
