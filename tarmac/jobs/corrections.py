"""Jobs that apply the corrections feed to the stored archive and daily report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tarmac import files
from tarmac.operators.lookup import Lookup
from tarmac.plans import corrections
from tarmac.plans.cleaning import clean_flights, flight_date
from tarmac.plans.corrections import MESSAGE_ORDER
from tarmac.plans.reports import DAILY_REPORT
from tarmac.schemas import RECORD_FIELDS
from tarmac.sources.bucketed import get_or_create_bucketed_table
from tarmac.sources.catalog import load, table_path
from tarmac.sources.keyed_table import DELETED, KeyedTable
from tarmac.workspace import materialise, resolve_output_folder


def open_archive(flights: DataFrame, path: str) -> KeyedTable:
    """Open the archive table at `path`, initialising it from `flights` if it does not exist."""
    archive = KeyedTable(flights.sparkSession, path, ["flight_id"])
    if archive.latest_version() is None:
        provenance = {
            "sent_at": lit(None).cast("timestamp_ntz"),
            "message_id": lit(None).cast("bigint"),
            "change_kind": lit("kept"),
        }
        archive.replace(flights.withColumns(provenance))
    return archive


def merge_feed(archive: KeyedTable, feed: DataFrame) -> int:
    """Upsert feed messages into the archive as one new version, writing only the changed flights.

    Every record, including tombstones, tracks its source message and is only overwritten by a
    later one. Merges are therefore idempotent, and a feed can be applied in batches in any order.
    """
    incoming = corrections.latest_messages(feed)
    order_key = struct(*MESSAGE_ORDER)
    existing = archive.find(incoming).select(
        "flight_id",
        order_key.alias("stored_order"),
        col("change_kind").alias("stored_kind"),
    )
    was_archived = col("stored_kind").isin("kept", "updated")
    changes = (
        incoming.join(existing, "flight_id", "left")
        .filter(col("stored_order").isNull() | (order_key > col("stored_order")))
        .withColumn("change_kind", when(was_archived, "updated").otherwise("inserted"))
        .withColumnRenamed("withdrawn", DELETED)
    )
    return archive.upsert(changes)


def refresh_report(
    report: KeyedTable, flights: DataFrame, feed: DataFrame, carriers: DataFrame
) -> int:
    """Recompute the dates affected by the feed and commit those whose metrics changed.

    `feed` must contain all messages so far. Affected dates are recomputed from their flights rather than
    adjusted by deltas, so they match a full rebuild even when a correction removes an extreme outlier.
    """
    affected_dates = materialise(corrections.affected_dates(flights, feed))
    corrected_flights = corrections.apply_corrections(flights, feed).withColumn(
        "flight_date", flight_date()
    )
    affected_flights = Lookup.measured(affected_dates).restrict(corrected_flights)
    return report.replace_keys(
        affected_dates, DAILY_REPORT.of(clean_flights(affected_flights, carriers))
    )


def audit_flight_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, invalid and superseded messages per day to monitor feed stability."""
    return corrections.feed_audit(load(spark, data_dir, "flight_feed"))


def find_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the archive with its corrected version to find the months that need reprocessing."""
    return corrections.changed_months(
        load(spark, data_dir, "flights"), load(spark, data_dir, "flight_feed")
    )


def measure_correction_impact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the archived flights withdrawn, edited or relabelled by the feed, per carrier.

    The first run for an output folder writes the archive there as a catalog table bucketed by `flight_id`.
    Later runs shuffle only the feed.
    """
    folder = files.join(resolve_output_folder(spark, out_dir), "bucketed_archive")
    table_name = get_or_create_bucketed_table(
        load(spark, data_dir, "flights"),
        table_path(data_dir, "flights"),
        "flight_id",
        folder,
    )
    return corrections.correction_impact(
        spark.table(table_name), load(spark, data_dir, "flight_feed")
    )


def merge_flight_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving records, corrections and withdrawals into the stored archive.

    `change_kind` is 'kept' for a flight without a message, 'updated' for an archived flight with
    one, and 'inserted' for a flight that appears only in the feed.
    """
    archive = open_archive(
        load(spark, data_dir, "flights"),
        files.join(resolve_output_folder(spark, out_dir), "archive"),
    )
    version = merge_feed(archive, load(spark, data_dir, "flight_feed"))
    return archive.read(version).select("flight_id", *RECORD_FIELDS, "change_kind")


def refresh_daily_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply corrections to the stored daily report and return it with each date's original flight count."""
    flights = load(spark, data_dir, "flights")
    carriers = load(spark, data_dir, "carriers")
    report = KeyedTable(
        spark,
        files.join(resolve_output_folder(spark, out_dir), "corrected_daily_report"),
        ["flight_date"],
    )
    if report.latest_version() is None:
        report.replace(DAILY_REPORT.of(clean_flights(flights, carriers)))
    refreshed = report.read(
        refresh_report(report, flights, load(spark, data_dir, "flight_feed"), carriers)
    )
    original_counts = (
        report.read(0)
        .select("flight_date", "total_flights")
        .toDF("same_date", "flights_before")
    )
    joined = refreshed.join(
        original_counts, col("flight_date").eqNullSafe(col("same_date")), "left"
    )
    return joined.drop("same_date").fillna({"flights_before": 0})
