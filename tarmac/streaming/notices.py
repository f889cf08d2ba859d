"""Append-only notice streams for ticketing and paging systems, which cannot handle retractions.

The tables in `alerts` are eventually exact, but keep state for every message and update earlier rows. These
streams append each notice once and keep only recent state. The trade-off is that messages behind the watermark
are dropped; a reconciliation table alongside each output counts the affected records.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tarmac import files
from tarmac.jobs.inputs import load_current_model
from tarmac.models.linear import LinearModels
from tarmac.plans.cleaning import flight_date
from tarmac.plans.disruption import is_sent_promptly
from tarmac.sources.catalog import load, load_stream
from tarmac.sources.tables import write_table
from tarmac.streaming.alerts import (
    DRIFT_RULE,
    OUTCOME_DEADLINE,
    is_closing_message,
    compute_model_errors,
)
from tarmac.streaming.disruption import ALLOWED_LATENESS
from tarmac.streaming.runner import start_append
from tarmac.streaming.stateful import (
    DRIFT,
    HOUR,
    aggregate_closed_windows,
    find_unanswered_requests,
    detect_drift_and_inactivity,
)
from tarmac.workspace import resolve_output_folder

# Lookback window: how long before a flight's deadline a withdrawal or cancellation may be sent and still match.
CLOSING_HORIZON = timedelta(days=60)
# Inactivity timeout for a carrier, and the minimum outcome count to report it, which filters out spurious codes.
SILENT_AFTER = timedelta(days=3)
REGULAR_OUTCOMES = 20

OUTCOME_NOTICES = "outcome_notices"
OUTCOME_LEDGER = "outcome_notice_ledger"
HOURLY_ERRORS = "hourly_errors"
CARRIER_NOTICES = "carrier_notices"
CARRIER_LEDGER = "carrier_notice_ledger"

_CARRIER = "unique_carrier"
_COLUMNS = {
    OUTCOME_NOTICES: "flight_id bigint, flight_date date, unique_carrier string, origin string, due_at timestamp_ntz",
    HOURLY_ERRORS: "unique_carrier string, starts_at timestamp_ntz, events bigint, total double",
    CARRIER_NOTICES: """unique_carrier string, kind string, since timestamp_ntz, raised_at timestamp_ntz,
        outcomes bigint, level double""",
}


def read_append_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the committed rows of one of this module's append-only tables."""
    return spark.read.schema(_COLUMNS[name]).parquet(files.join(folder, name))


def start_outcome_notices(
    schedule: DataFrame,
    feed: DataFrame,
    folder: str,
    every: str | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append each scheduled flight with no closing message by its deadline, once event time is `lateness` past it."""
    notices = find_unanswered_requests(
        _get_flight_deadlines(schedule),
        _get_closing_messages(feed),
        "flight_id",
        CLOSING_HORIZON,
        lateness,
    )
    return start_append(notices, folder, OUTCOME_NOTICES, every)


def start_hourly_errors(
    feed: DataFrame,
    model: LinearModels,
    folder: str,
    every: str | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append each carrier's hourly outcome count and total model error once the window closes."""
    hours = aggregate_closed_windows(
        _compute_timely_errors(feed, model),
        _CARRIER,
        "message_id",
        "sent_at",
        "error",
        lateness,
    )
    return start_append(hours, folder, HOURLY_ERRORS, every)


def start_carrier_notices(
    spark: SparkSession, folder: str, every: str | None = None
) -> StreamingQuery:
    """Stream the hourly errors in `folder`, and append a notice for each carrier that drifts or becomes inactive.

    Start this after `start_hourly_errors`. They are separate queries because Spark does not support
    `applyInPandasWithState` after an aggregation.
    """
    hours = spark.readStream.schema(_COLUMNS[HOURLY_ERRORS]).parquet(
        files.join(folder, HOURLY_ERRORS)
    )
    notices = detect_drift_and_inactivity(
        hours, _CARRIER, DRIFT_RULE, SILENT_AFTER
    ).withColumnRenamed("events", "outcomes")
    should_notify = (col("kind") == DRIFT) | (col("outcomes") >= REGULAR_OUTCOMES)
    return start_append(notices.where(should_notify), folder, CARRIER_NOTICES, every)


def reconcile_flights(
    schedule: DataFrame, feed: DataFrame, notices: DataFrame
) -> DataFrame:
    """Break down each date's scheduled `flights` by their status in the full feed and whether a notice was sent.

    Flights closed on time are `reported` if they have no notice and `unfounded` (false positives) if they do.
    The rest are `noticed`, or `unnoticed` if they are not yet due or were published after the watermark had
    passed their deadline.
    """
    closed = (
        _get_closing_messages(feed)
        .groupBy("flight_id")
        .agg(F.min("sent_at").alias("closed_at"))
    )
    flights = (
        _get_flight_deadlines(schedule)
        .dropDuplicates(["flight_id"])
        .join(closed, "flight_id", "left")
    )
    flights = flights.join(
        notices.select("flight_id", lit(True).alias("notice")), "flight_id", "left"
    )
    closed_on_time = (col("closed_at") < col("due_at")).eqNullSafe(True)
    has_notice = col("notice").isNotNull()
    return flights.groupBy("flight_date").agg(
        count("*").alias("flights"),
        count_if(closed_on_time & ~has_notice).alias("reported"),
        count_if(closed_on_time & has_notice).alias("unfounded"),
        count_if(~closed_on_time & has_notice).alias("noticed"),
        count_if(~closed_on_time & ~has_notice).alias("unnoticed"),
    )


def reconcile_outcomes(
    feed: DataFrame, model: LinearModels, hours: DataFrame
) -> DataFrame:
    """Break down each carrier's `outcomes` in a static feed into `counted`, `too_late` and `pending` counts.

    An outcome is too late if it was sent before the end of the last stored hourly window but is not in any window.
    """
    closed_until = hours.agg(F.max("starts_at") + lit(HOUR)).scalar()
    outcomes = (
        _compute_timely_errors(feed, model)
        .select(_CARRIER, "message_id", "sent_at")
        .distinct()
    )
    by_carrier = outcomes.select(
        _CARRIER, (col("sent_at") < closed_until).alias("settled")
    ).groupBy(_CARRIER)
    by_carrier = by_carrier.agg(
        count("*").alias("outcomes"), count_if("settled").alias("settled")
    )
    joined = by_carrier.join(
        hours.groupBy(_CARRIER).agg(F.sum("events").alias("counted")), _CARRIER, "left"
    ).fillna(0)
    too_late = col("settled") - col("counted")
    pending = col("outcomes") - col("settled")
    return joined.select(
        _CARRIER,
        "outcomes",
        "counted",
        too_late.alias("too_late"),
        pending.alias("pending"),
    )


def stream_outcome_notices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one notice per flight with a missing outcome, and count false positives in a reconciliation table."""
    folder = resolve_output_folder(spark, out_dir)
    tables = ("flight_schedule", "flight_feed")
    start_outcome_notices(
        *(load_stream(spark, data_dir, name) for name in tables), folder
    ).awaitTermination()
    notices = read_append_table(spark, folder, OUTCOME_NOTICES)
    reconciliation = reconcile_flights(
        *(load(spark, data_dir, name) for name in tables), notices
    )
    write_table(reconciliation, files.join(folder, OUTCOME_LEDGER))
    return notices


def stream_carrier_notices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one notice whenever a carrier is late more often than the current model predicts, or stops reporting."""
    folder = resolve_output_folder(spark, out_dir)
    model = load_current_model(spark, data_dir)
    start_hourly_errors(
        load_stream(spark, data_dir, "flight_feed"), model, folder
    ).awaitTermination()
    start_carrier_notices(spark, folder).awaitTermination()
    feed = load(spark, data_dir, "flight_feed")
    hours = read_append_table(spark, folder, HOURLY_ERRORS)
    write_table(
        reconcile_outcomes(feed, model, hours), files.join(folder, CARRIER_LEDGER)
    )
    return read_append_table(spark, folder, CARRIER_NOTICES)


def _get_flight_deadlines(schedule: DataFrame) -> DataFrame:
    flights = schedule.select(
        "flight_id", flight_date().alias("flight_date"), _CARRIER, "origin"
    )
    due_at = col("flight_date").cast("timestamp_ntz") + lit(OUTCOME_DEADLINE)
    return flights.withColumn("due_at", due_at).where(
        col("flight_id").isNotNull() & due_at.isNotNull()
    )


def _get_closing_messages(feed: DataFrame) -> DataFrame:
    return feed.where(is_closing_message() & col("flight_id").isNotNull()).select(
        "flight_id", "sent_at"
    )


def _compute_timely_errors(feed: DataFrame, model: LinearModels) -> DataFrame:
    """Compute model errors for promptly sent messages only.

    Corrections to old flights do not reflect current drift, and a bad timestamp must not advance the watermark.
    """
    return compute_model_errors(feed.where(is_sent_promptly()), model)
