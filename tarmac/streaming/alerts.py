"""Streaming alerts for overdue flight outcomes and per-carrier model drift."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tarmac import files
from tarmac.functions.parsing import is_float
from tarmac.functions.times import MICROSECOND, epoch_micros, week_number
from tarmac.jobs.inputs import load_current_model
from tarmac.models.features import LABEL
from tarmac.models.linear import LinearModels
from tarmac.operators.cusum import OPENING, AlarmRule, cusum
from tarmac.operators.lookup import Lookup
from tarmac.plans.cleaning import flight_date, model_inputs, cast_flight_fields
from tarmac.plans.corrections import MESSAGE_ORDER
from tarmac.plans.figures import is_cancelled
from tarmac.sources.catalog import load_stream
from tarmac.sources.keyed_table import DELETED, KeyedTable
from tarmac.streaming.runner import deduplicate_by_key, start_upsert
from tarmac.workspace import (
    create_local_dataframe,
    materialise,
    resolve_output_folder,
    scratch,
)

# A flight's outcome is due this long after the start of its flight date.
OUTCOME_DEADLINE = timedelta(hours=72)
# Raise an alarm at five more late flights than predicted, after allowing a slack of one per twenty flights.
DRIFT_RULE = AlarmRule(slack=0.05, limit=5.0)

_CARRIER = "unique_carrier"
_DAY_MICROS = timedelta(days=1) // MICROSECOND


def overdue_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, files.join(folder, "overdue_flights"), ["flight_id"])


def drift_days_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, files.join(folder, "drift_days"), [_CARRIER, "sent_date"])


def drift_alarms_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, files.join(folder, "drift_alarms"), ["message_id"])


def is_closing_message() -> Column:
    """Return whether a message closes its flight with a withdrawal, a cancellation or an arrival delay."""
    return col("withdrawn") | is_cancelled() | is_float(col("arr_delay"))


def compute_model_errors(feed: DataFrame, model: LinearModels) -> DataFrame:
    """Score each arrival message and compute its `error` as the label minus the predicted probability."""
    is_valid = (
        col("sent_at").isNotNull()
        & col(_CARRIER).isNotNull()
        & ~col("withdrawn").eqNullSafe(True)
    )
    arrivals = cast_flight_fields(feed.filter(is_valid), ["arr_delay"]).withColumn(
        "carrier_code", col(_CARRIER)
    )
    scored = model.score(model_inputs(arrivals, [_CARRIER, *MESSAGE_ORDER]))
    sent_date = col("sent_at").cast("date")
    error = col(LABEL) - col("probability")
    return scored.select(
        _CARRIER, sent_date.alias("sent_date"), *MESSAGE_ORDER, error.alias("error")
    )


def start_overdue_outcomes(
    schedule: DataFrame,
    feed: DataFrame,
    folder: str,
    every: str | None = None,
    timeout: timedelta = OUTCOME_DEADLINE,
) -> StreamingQuery:
    """Maintain a table of scheduled flights for which no closing message was sent before their deadline.

    A withdrawal, a cancellation or an arrival delay closes a flight. Deadlines use the feed's event time: a deadline
    has passed once any message was sent at or after it. A flight closed late stays in the table, with that message as
    `closed_by`. A flight whose message was sent on time but delivered late is retracted, which a watermarked
    outer join could not do.

    Both streams update one state row per flight, so either may arrive first. The state is partitioned by week, and
    each micro-batch reads the flights it updated and the weeks whose deadlines have just passed.
    """
    spark = schedule.sparkSession
    watched = KeyedTable(
        spark,
        files.join(folder, "watched_flights"),
        ["flight_id"],
        week_number(col("flight_date")),
    )
    overdue = overdue_table(spark, folder)
    timeout_micros = timeout // MICROSECOND
    deadline = unix_date("flight_date") * _DAY_MICROS + timeout_micros

    def upsert_overdue_flights(version: int) -> None:
        if overdue.has(version):
            return
        prev_ts = _get_max_event_time(spark, watched, version - 1)
        curr_ts = _get_max_event_time(spark, watched, version)
        flights = watched.written(version).drop(DELETED)
        if version and curr_ts != prev_ts:
            days = (
                None
                if prev_ts is None
                else _build_date_range(
                    spark, prev_ts - timeout_micros, curr_ts - timeout_micros
                )
            )
            previously_pending = watched.read(version, near=days).filter(
                ~_is_past_deadline(deadline, prev_ts)
            )
            flights = flights.filter(_is_past_deadline(deadline, prev_ts)).unionByName(
                previously_pending
            )
        closed_on_time = (col("closing.sent") < deadline).eqNullSafe(True)
        changes = flights.filter(
            _is_past_deadline(deadline, prev_ts)
            | (_is_past_deadline(deadline, curr_ts) & ~closed_on_time)
        )
        output_cols = (
            "flight_id",
            "flight_date",
            _CARRIER,
            "origin",
            col("closing.message_id").alias("closed_by"),
        )
        overdue.upsert(
            changes.select(*output_cols, closed_on_time.alias(DELETED)), version
        )

    return start_upsert(
        _build_flight_state(schedule, feed), watched, every, then=upsert_overdue_flights
    )


def start_drift_alarms(
    feed: DataFrame,
    model: LinearModels,
    folder: str,
    every: str | None = None,
    rule: AlarmRule = DRIFT_RULE,
) -> StreamingQuery:
    """Maintain each carrier's daily cumulative sum (CUSUM) of model errors and the messages that triggered alarms.

    Outcomes are processed in event-time order regardless of when they arrive, so each is stored with its
    error, partitioned by week. For each affected carrier, a micro-batch resumes from the final CUSUM level before
    the first affected day and replays from there. A late-arriving outcome can therefore move or retract an alarm.
    """
    spark = feed.sparkSession
    outcomes = KeyedTable(
        spark,
        files.join(folder, "drift_outcomes"),
        ["message_id"],
        week_number(col("sent_date")),
    )
    days = drift_days_table(spark, folder)
    alarms = drift_alarms_table(spark, folder)

    def update_drift_tables(version: int) -> None:
        if days.has(version):
            return
        with scratch():
            replay_rows = stale_keys = outcomes.written(version)
            if version:
                known_days = days.read(version - 1).unionByName(
                    replay_rows, allowMissingColumns=True
                )
                replay_starts = _get_replay_starts(replay_rows, days.read(version - 1))
                replay_rows = _filter_replay_rows(
                    replay_starts,
                    outcomes.read(
                        version, near=_filter_replay_rows(replay_starts, known_days)
                    ),
                )
                stale_keys = _filter_replay_rows(
                    replay_starts, alarms.read(version - 1)
                )
            result = cusum(
                replay_rows, _CARRIER, ["sent_date", *MESSAGE_ORDER], "error", rule
            )
            if not alarms.has(version):
                alarms.replace_keys(stale_keys, result.alarms, version)
            days.upsert(result.periods.withColumnRenamed("rows", "outcomes"), version)

    return start_upsert(
        deduplicate_by_key(compute_model_errors(feed, model), "message_id"),
        outcomes,
        every,
        then=update_drift_tables,
    )


def stream_overdue_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List scheduled flights whose outcome was not reported on time, which reports would silently omit."""
    folder = resolve_output_folder(spark, out_dir)
    schedule = load_stream(spark, data_dir, "flight_schedule")
    feed = load_stream(spark, data_dir, "flight_feed")
    start_overdue_outcomes(schedule, feed, folder).awaitTermination()
    return overdue_table(spark, folder).read()


def stream_drift_alarms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Raise an alarm when a carrier's flights are persistently late more often than the current model predicts."""
    folder = resolve_output_folder(spark, out_dir)
    feed = load_stream(spark, data_dir, "flight_feed")
    start_drift_alarms(
        feed, load_current_model(spark, data_dir), folder
    ).awaitTermination()
    return drift_days_table(spark, folder).read()


def _build_flight_state(schedule: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each scheduled flight with its earliest `closing` message.

    An extra sentinel row with a null `flight_id` holds the feed's maximum event time in `clock`.
    """
    flight_details = struct(flight_date().alias("flight_date"), _CARRIER, "origin")
    flights = schedule.filter(flight_date().isNotNull() & col("flight_id").isNotNull())
    messages = feed.filter(col("sent_at").isNotNull()).withColumn(
        "sent", epoch_micros(col("sent_at"))
    )
    sentinel_key = lit(None).cast("bigint")
    state_keys = when(is_closing_message(), array("flight_id", sentinel_key)).otherwise(
        array(sentinel_key)
    )
    updates = messages.select(
        explode(state_keys).alias("flight_id"),
        struct("sent", "message_id").alias("message"),
    )
    return (
        flights.select("flight_id", flight_details.alias("listing"))
        .unionByName(updates, allowMissingColumns=True)
        .groupBy("flight_id")
        .agg(
            F.max("listing").alias("listing"),
            F.min("message").alias("closing"),
            F.max("message.sent").alias("clock"),
        )
        .filter(col("listing").isNotNull() | col("flight_id").isNull())
        .select("flight_id", "listing.*", "closing", "clock")
    )


def _get_max_event_time(
    spark: SparkSession, watched: KeyedTable, version: int
) -> int | None:
    """Return the maximum event time as of this version, in epoch microseconds, or None if there are no messages."""
    if version < 0:
        return None
    sentinel = watched.find(
        create_local_dataframe(
            spark, [(None, None)], "flight_id bigint, flight_date date"
        ),
        version,
    )
    return sentinel.agg(F.max("clock")).first()[0]


def _is_past_deadline(deadline: Column, event_time: int | None) -> Column:
    return lit(False) if event_time is None else deadline <= event_time


def _build_date_range(
    spark: SparkSession, start_micros: int, end_micros: int
) -> DataFrame:
    days = spark.range(start_micros // _DAY_MICROS, end_micros // _DAY_MICROS + 1)
    return days.select(date_from_unix_date(col("id").cast("int")).alias("flight_date"))


def _get_replay_starts(new_outcomes: DataFrame, days: DataFrame) -> Lookup:
    """Return the first affected date (`since`) and its initial CUSUM level for each carrier with new outcomes."""
    start_dates = new_outcomes.groupBy(_CARRIER).agg(F.min("sent_date").alias("since"))
    prior_date = when(col("sent_date") < col("since"), col("sent_date"))
    initial_level = coalesce(max_by("level", prior_date), lit(0.0)).alias(OPENING)
    return Lookup.measured(
        materialise(
            start_dates.join(days, _CARRIER, "left")
            .groupBy(_CARRIER, "since")
            .agg(initial_level)
        )
    )


def _filter_replay_rows(replay_starts: Lookup, df: DataFrame) -> DataFrame:
    return replay_starts.attach(df, [_CARRIER]).filter(col("sent_date") >= col("since"))
