"""Streams over the feed of outcomes, corrections and withdrawals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, shiftright, to_date, when
from pyspark.sql.streaming import StreamingQuery

from tarmac import files
from tarmac.functions.measures import percent, rounded_mean, rounded_ratio
from tarmac.functions.parsing import lenient_float
from tarmac.plans.cleaning import with_carriers
from tarmac.plans.corrections import MESSAGE_ORDER, latest_messages
from tarmac.plans.figures import is_cancelled
from tarmac.schemas import RECORD_FIELDS
from tarmac.sources.catalog import load, load_stream
from tarmac.sources.keyed_table import DELETED, KeyedTable
from tarmac.streaming.runner import deduplicate_by_key, start_upsert
from tarmac.workspace import resolve_output_folder

# The only flight columns that the scorecard depends on.
_CONTRIBUTION = ("unique_carrier", "arr_delay", "is_cancelled")

_IDS_PER_ZONE_BITS = 18


def flight_keyed_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table keyed by flight and zoned by id range, so that a batch can skip most unrelated flights."""
    return KeyedTable(
        spark, path, ["flight_id"], zone=shiftright("flight_id", _IDS_PER_ZONE_BITS)
    )


def current_flights_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, files.join(folder, "current_flights"), ["flight_id"])


def scorecard_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, files.join(folder, "live_scorecard"), ["carrier_name"])


def hourly_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, files.join(folder, "airport_hours"), ["origin", "sent_date", "sent_hour"]
    )


def current_records(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a stream of the latest values of `columns` per flight, with withdrawn flights marked as deleted.

    Withdrawn flights stay in the state as tombstones, so that an older, late-arriving message cannot restore them.
    """
    required_cols = dict.fromkeys(["flight_id", *MESSAGE_ORDER, "withdrawn", *columns])
    return latest_messages(feed.select(*required_cols)).select(
        "flight_id", *columns, col("withdrawn").alias(DELETED)
    )


def start_current_flights(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of each flight's latest record."""
    records = current_records(feed, ["message_id", *RECORD_FIELDS])
    return start_upsert(
        records, current_flights_table(feed.sparkSession, folder), every
    )


def start_carrier_scorecard(
    feed: DataFrame, carriers: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain a carrier scorecard of the current flights, including cancelled ones.

    Each batch retracts its flights' previous contributions and adds their new ones. The running
    aggregate counts flights per carrier and delay rather than summing delays, so retractions
    are exact for any value and the aggregate stays small.
    """
    spark = feed.sparkSession
    contributions = flight_keyed_table(spark, files.join(folder, "scorecard_flights"))
    counts_table = KeyedTable(
        spark, files.join(folder, "scorecard_tally"), _CONTRIBUTION
    )
    scorecard = scorecard_table(spark, folder)

    def update_scorecard(version: int) -> None:
        if not counts_table.has(version):
            counts = contributions.difference(version).select(
                *_CONTRIBUTION, col("sign").alias("flights")
            )
            if version > 0:
                counts = counts.unionByName(counts_table.read(version - 1))
            totals = counts.groupBy(*_CONTRIBUTION).agg(
                F.sum("flights").alias("flights")
            )
            counts_table.replace(totals.filter(col("flights") > 0), version)
        if not scorecard.has(version):
            scorecard.replace(
                _build_scorecard(counts_table.read(version), carriers), version
            )

    typed = feed.withColumns(
        {"arr_delay": lenient_float(col("arr_delay")), "is_cancelled": is_cancelled()}
    )
    return start_upsert(
        current_records(typed, _CONTRIBUTION),
        contributions,
        every,
        then=update_scorecard,
    )


def start_airport_hours(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain metrics per origin and UTC hour of `sent_at`. Each message counts once, even if superseded."""
    is_valid = (
        col("sent_at").isNotNull()
        & col("origin").isNotNull()
        & ~col("withdrawn").eqNullSafe(True)
    )
    dep_delay = lenient_float(col("dep_delay")).alias("dep_delay")
    messages = feed.filter(is_valid).select(
        "message_id", "origin", "sent_at", "cancelled", dep_delay
    )
    hourly_metrics = (
        deduplicate_by_key(messages, "message_id")
        .groupBy(
            "origin",
            to_date("sent_at").alias("sent_date"),
            hour("sent_at").alias("sent_hour"),
        )
        .agg(
            count("*").alias("message_count"),
            count_if(is_cancelled()).alias("cancelled_messages"),
            rounded_mean(col("dep_delay")).alias("avg_dep_delay"),
        )
    )
    return start_upsert(hourly_metrics, hourly_table(feed.sparkSession, folder), every)


def stream_current_flights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each flight's current record from a feed with duplicates, late messages and withdrawals."""
    folder = resolve_output_folder(spark, out_dir)
    start_current_flights(
        load_stream(spark, data_dir, "flight_feed"), folder
    ).awaitTermination()
    return current_flights_table(spark, folder).read()


def stream_carrier_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a live carrier scorecard in which a correction or withdrawal retracts the earlier record."""
    folder = resolve_output_folder(spark, out_dir)
    feed = load_stream(spark, data_dir, "flight_feed")
    carriers = load(spark, data_dir, "carriers")
    start_carrier_scorecard(feed, carriers, folder).awaitTermination()
    return scorecard_table(spark, folder).read()


def stream_airport_hourly_delays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate reported delays and cancellations by airport and hour."""
    folder = resolve_output_folder(spark, out_dir)
    start_airport_hours(
        load_stream(spark, data_dir, "flight_feed"), folder
    ).awaitTermination()
    return hourly_table(spark, folder).read()


def _build_scorecard(flight_counts: DataFrame, carriers: DataFrame) -> DataFrame:
    flights = col("flights")
    delay = col("arr_delay").cast("double")
    return (
        with_carriers(flight_counts, carriers, "inner")
        .groupBy("carrier_name")
        .agg(
            F.sum(flights).alias("total_flights"),
            rounded_ratio(
                F.sum(flights * delay), F.sum(when(delay.isNotNull(), flights))
            ).alias("avg_arr_delay"),
            percent(
                F.sum(when(col("is_cancelled"), flights).otherwise(0)), F.sum(flights)
            ).alias("cancel_rate"),
        )
    )
