"""Apply the corrections feed, in which each message upserts or deletes (withdraws) a full flight record.

Only the latest message per flight applies. The feed is deduplicated before it is joined to the archive,
so both sides of every join have unique keys regardless of how many messages a flight has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from tarmac.functions.parsing import lenient_float
from tarmac.operators.lookup import Lookup
from tarmac.operators.ranking import latest_per_key
from tarmac.plans.cleaning import flight_date
from tarmac.schemas import LATE_THRESHOLD_MINUTES, RECORD_FIELDS
from tarmac.workspace import materialise

# The latest message takes precedence. A null timestamp sorts before any non-null one.
MESSAGE_ORDER = ("sent_at", "message_id")

_MONTH = ("flight_year", "flight_month")


def latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message per flight, with a null `withdrawn` set to false. Supports streaming."""
    keyed_messages = feed.filter(col("flight_id").isNotNull())
    latest = latest_per_key(keyed_messages, ["flight_id"], MESSAGE_ORDER)
    return latest.withColumn("withdrawn", col("withdrawn").eqNullSafe(True))


def apply_corrections(flights: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the archive with the feed's upserts and withdrawals applied."""
    latest = latest_messages(feed)
    unchanged = flights.join(latest, "flight_id", "left_anti")
    return unchanged.unionByName(
        latest.filter(~col("withdrawn")).select(*flights.columns)
    )


def affected_dates(flights: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the distinct dates, including null, that flights in the feed have in the archive or in any upsert.

    Superseded messages are included, since an earlier report may show the flight on their date.
    """
    keyed_messages = feed.filter(col("flight_id").isNotNull())
    archived = flights.join(
        keyed_messages.select("flight_id").distinct(), "flight_id", "left_semi"
    )
    upserts = keyed_messages.filter(~col("withdrawn").eqNullSafe(True))
    date = flight_date().alias("flight_date")
    return archived.select(date).union(upserts.select(date)).distinct()


def changed_months(flights: DataFrame, feed: DataFrame) -> DataFrame:
    """Count the records per month before and after correction, and how many were removed and added.

    An update counts as one removal and one addition. A message identical to the archived record is a no-op. A no-op
    has the same date as its record, so flights on dates absent from the feed are shuffled with only their ID and month.
    """
    month = struct(*_MONTH)
    details = struct(*[name for name in RECORD_FIELDS if name not in _MONTH])
    feed_dates = Lookup.measured(
        materialise(feed.select(_day_key()).distinct()).withColumn("named", lit(True))
    )
    archived = feed_dates.attach(
        flights.select("flight_id", *RECORD_FIELDS, _day_key()), ["day_key"], "left"
    ).select("flight_id", *_MONTH, when(col("named"), details).alias("details"))
    latest = latest_messages(feed)
    messages = latest.select(
        "flight_id", "withdrawn", month.alias("new_month"), details.alias("new_details")
    )
    has_message = col("withdrawn").isNotNull()
    is_unchanged = (col("new_month") == month) & col("new_details").eqNullSafe(
        col("details")
    )
    is_noop = has_message & ~col("withdrawn") & is_unchanged

    # Every latest upsert counts as an addition; the matching archive row subtracts 1 to cancel out a no-op.
    archive_counts = archived.join(messages, "flight_id", "left").select(
        *_MONTH,
        lit(1).alias("before"),
        (has_message & ~is_noop).cast("int").alias("removed"),
        (-is_noop.cast("int")).alias("added"),
    )
    upsert_counts = latest.filter(~col("withdrawn")).select(
        *_MONTH, lit(0), lit(0), lit(1)
    )
    before = F.sum("before")
    removed = F.sum("removed")
    added = F.sum("added")
    return (
        archive_counts.union(upsert_counts)
        .groupBy(*_MONTH)
        .agg(
            before.alias("rows_before"),
            (before - removed + added).alias("rows_after"),
            removed.alias("rows_removed"),
            added.alias("rows_added"),
            (removed + added > 0).alias("changed"),
        )
    )


def _day_key() -> Column:
    """Return the flight date as an integer key. Incomplete and invalid dates map to 0 to bound key cardinality."""
    return coalesce(unix_date(flight_date()), lit(0)).alias("day_key")


def feed_audit(feed: DataFrame) -> DataFrame:
    """Count message outcomes per sent date. Messages without a timestamp are grouped under a null date.

    `copies` counts duplicate deliveries of a message. A message is `unaddressed` if it has no flight ID
    and `superseded` if its flight has a later message. Otherwise it counts as a withdrawal or as the
    flight's current record.
    """
    messages = materialise(
        feed.groupBy("flight_id", *MESSAGE_ORDER, "withdrawn").count()
    )
    day = to_date("sent_at").alias("sent_date")
    sent = messages.select(
        day,
        (col("count") - 1).alias("copies"),
        col("flight_id").isNull().alias("unaddressed"),
    )
    latest = latest_messages(messages).select(day, "withdrawn")
    message_count = count("copies")
    missing_id_count = count_if("unaddressed")
    return (
        sent.unionByName(latest, allowMissingColumns=True)
        .groupBy("sent_date")
        .agg(
            message_count.alias("messages"),
            F.sum("copies").alias("copies"),
            missing_id_count.alias("unaddressed"),
            (message_count - missing_id_count - count("withdrawn")).alias("superseded"),
            count_if("withdrawn").alias("withdrawals"),
            count_if(~col("withdrawn")).alias("current_records"),
        )
    )


def correction_impact(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """Count the flights that have a message, per archived carrier, by the effect of their latest message.

    A flight is `withdrawn`, `restated` (unchanged) or `edited`. Edits that flip the late label (arrival delay
    above the threshold) are counted in `became_late` and `no_longer_late`; these are the ones that matter to
    a trained model. An archive that is bucketed by flight_id is not shuffled.
    """
    record = struct(*RECORD_FIELDS)
    corrections = latest_messages(feed).select(
        "flight_id", "withdrawn", record.alias("new")
    )
    joined = archive.select("flight_id", record.alias("old")).join(
        corrections, "flight_id"
    )
    was_late, is_late = (
        (lenient_float(col(f"{side}.arr_delay")) > LATE_THRESHOLD_MINUTES).eqNullSafe(
            True
        )
        for side in ("old", "new")
    )
    is_upsert = ~col("withdrawn")
    is_unchanged = col("old").eqNullSafe(col("new"))
    return joined.groupBy(col("old.unique_carrier").alias("unique_carrier")).agg(
        count("*").alias("flights"),
        count_if("withdrawn").alias("withdrawn"),
        count_if(is_upsert & is_unchanged).alias("restated"),
        count_if(is_upsert & ~is_unchanged).alias("edited"),
        count_if(is_upsert & is_late & ~was_late).alias("became_late"),
        count_if(is_upsert & was_late & ~is_late).alias("no_longer_late"),
    )
