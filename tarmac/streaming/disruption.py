"""Streams that sessionise each airport's delays and cancellations into disruption sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    session_window,
    struct,
    timestamp_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tarmac import files
from tarmac.functions.times import MICROSECOND, epoch_micros, format_interval
from tarmac.operators.lookup import Lookup
from tarmac.plans import disruption
from tarmac.plans.corrections import MESSAGE_ORDER
from tarmac.plans.disruption import SESSION_GAP
from tarmac.sources.catalog import load, load_stream
from tarmac.sources.keyed_table import DELETED, KeyedTable
from tarmac.sources.tables import write_table
from tarmac.streaming.runner import deduplicate_by_key, start_append, start_upsert
from tarmac.workspace import materialise, resolve_output_folder, scratch

# Watermark delay: how far a message may lag the latest event time and still be included in a burst.
ALLOWED_LATENESS = timedelta(hours=24)

BURSTS, BURST_LEDGER = "delay_bursts", "burst_ledger"
_BURST_COLUMNS = """origin string, first_message_id bigint, last_message_id bigint, incidents bigint,
    starts_at timestamp_ntz, ends_at timestamp_ntz"""


def disruptions_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, files.join(folder, "disruption_spells"), ["first_message_id"]
    )


def read_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BURST_COLUMNS).parquet(files.join(folder, BURSTS))


def start_disruptions(
    feed: DataFrame, schedule: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain all disruption sessions, including open ones, with the number of flights scheduled during each.

    Late incidents are never dropped: they can extend a session at either end or merge two sessions. The state
    holds one row per origin and hour, from which each batch recomputes the sessions and upserts those that changed.

    `schedule` is a static DataFrame. It is read each time the query starts, and the first batch after that
    recomputes the flight counts of all sessions.
    """
    spark = feed.sparkSession
    periods = KeyedTable(
        spark, files.join(folder, "incident_periods"), ["origin", "period"]
    )
    table, departures = disruptions_table(spark, folder), materialise(
        disruption.count_scheduled_departures(schedule)
    )
    counts_are_current = False

    def upsert_sessions(version: int) -> None:
        nonlocal counts_are_current
        if table.has(version):
            return
        with scratch():
            current = materialise(
                disruption.sessionise_incidents(periods.read(version))
            )
            previous = table.read(version - 1) if version else current.limit(0)
            # Sessions only gain incidents, so one with the same first message and incident count is unchanged.
            changed = current.join(
                previous, ["first_message_id", "incidents"], "left_anti"
            )
            updates = disruption.with_scheduled_flights(
                changed if counts_are_current else current, departures
            )
            tombstones = previous.join(
                current, "first_message_id", "left_anti"
            ).withColumn(DELETED, lit(True))
            table.upsert(
                updates.unionByName(tombstones, allowMissingColumns=True), version
            )
        counts_are_current = True

    by_period = disruption.incident_periods(
        deduplicate_by_key(disruption.incidents(feed), "message_id")
    )
    return start_upsert(by_period, periods, every, then=upsert_sessions)


def start_bursts(
    feed: DataFrame,
    folder: str,
    every: str | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append each closed session (a burst) to a Parquet table once, when event time is `lateness` past its end.

    Intended for consumers that cannot handle retractions. Closed bursts and their messages are evicted, so the
    state is bounded by the last `lateness` of the feed. The trade-off is that incidents behind the watermark
    are dropped; `reconcile_incidents` counts them.
    """
    events = disruption.incidents(feed).withColumn(
        "event_time", timestamp_micros(epoch_micros(col("sent_at")))
    )
    deduped = deduplicate_by_key(
        events.withWatermark("event_time", format_interval(lateness)),
        "message_id",
        "event_time",
    )
    # Spark also merges adjacent session windows, but incidents exactly one gap apart belong in separate sessions.
    session = session_window("event_time", format_interval(SESSION_GAP - MICROSECOND))
    sort_key = struct(*MESSAGE_ORDER)
    bursts = deduped.groupBy("origin", session).agg(
        F.min(sort_key)["message_id"].alias("first_message_id"),
        F.max(sort_key)["message_id"].alias("last_message_id"),
        count("*").alias("incidents"),
        F.min("sent_at").alias("starts_at"),
        (F.max("sent_at") + lit(SESSION_GAP)).alias("ends_at"),
    )
    return start_append(bursts.drop("session_window"), folder, BURSTS, every)


def reconcile_incidents(feed: DataFrame, bursts: DataFrame) -> DataFrame:
    """Break down each origin's `incidents` in a static feed into `in_bursts`, `too_late` and `pending` counts.

    An incident is too late if it was sent before the end of its origin's last closed burst but is not in any
    burst. Incidents sent from then on are pending until a later burst closes.
    """
    closed = bursts.groupBy("origin").agg(
        F.max("ends_at").alias("closed_until"), F.sum("incidents").alias("in_bursts")
    )
    joined = Lookup.measured(closed).attach(
        disruption.incidents(feed).distinct(), ["origin"], "left"
    )
    finalised = count_if(col("sent_at") < col("closed_until"))
    in_bursts = coalesce(F.max("in_bursts"), lit(0))
    return joined.groupBy("origin").agg(
        count("*").alias("incidents"),
        in_bursts.alias("in_bursts"),
        (finalised - in_bursts).alias("too_late"),
        (count("*") - finalised).alias("pending"),
    )


def stream_disruption_spells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionise each airport's delays and cancellations, and count the flights scheduled during each session."""
    folder = resolve_output_folder(spark, out_dir)
    feed = load_stream(spark, data_dir, "flight_feed")
    schedule = load(spark, data_dir, "flight_schedule")
    start_disruptions(feed, schedule, folder).awaitTermination()
    sessions = disruptions_table(spark, folder).read()
    return sessions.select(
        "origin",
        "first_message_id",
        "last_message_id",
        "incidents",
        "scheduled_flights",
    )


def stream_delay_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit finalised delay bursts using bounded state, and write a reconciliation table that counts late data."""
    folder = resolve_output_folder(spark, out_dir)
    start_bursts(load_stream(spark, data_dir, "flight_feed"), folder).awaitTermination()
    bursts = read_bursts(spark, folder)
    write_table(
        reconcile_incidents(load(spark, data_dir, "flight_feed"), bursts),
        files.join(folder, BURST_LEDGER),
    )
    return bursts
