"""Online learning stream that updates the stored classifier as outcomes arrive."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tarmac import files
from tarmac.jobs.serving import release_version
from tarmac.models import store
from tarmac.models.features import FLIGHT_FEATURES, LABEL
from tarmac.models.online import SIGN, update_model
from tarmac.plans.cleaning import model_inputs, cast_flight_fields
from tarmac.sources.catalog import load, load_stream, table_path
from tarmac.sources.journal import Journal
from tarmac.sources.keyed_table import KeyedTable
from tarmac.sources.tables import read_table, write_table
from tarmac.streaming.feed import flight_keyed_table, current_records
from tarmac.streaming.runner import start_upsert
from tarmac.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def start_model_updates(
    feed: DataFrame,
    store_path: str,
    folder: str,
    every: str | None = None,
    test: DataFrame | None = None,
) -> StreamingQuery:
    """Add a version to the model store for every batch that contains new outcomes.

    When a flight's current record changes, the model trains on the new record and retracts the previous
    one. A withdrawal also retracts the previous record. Duplicate, unchanged and superseded messages have
    no effect, so every flight has equal weight regardless of its message count. The stream must be the
    store's only writer.

    Each batch's result is written to the `model_updates` journal before it is registered, along with the
    model's log loss on that batch before the update. If `test` is given, each version is validated against
    it and served if it passes. Otherwise the version is only registered.
    """
    spark = feed.sparkSession
    outcomes = flight_keyed_table(spark, files.join(folder, "learned_outcomes"))
    journal = Journal(spark, files.join(folder, "model_updates"))

    def train_on_batch(batch_id: int) -> dict:
        state_dir = journal.read(batch_id - 1)["state"] if batch_id else None
        model = store.current_version(store.read_store(spark, store_path))
        evidence = (
            read_table(spark, files.join(folder, state_dir, "evidence"))
            if state_dir
            else None
        )
        update = update_model(model, evidence, _get_outcome_changes(outcomes, batch_id))
        if update is None:
            return {"state": state_dir, "model_version": None, "flights": 0}
        state_dir = files.join("model_state", str(batch_id))
        write_table(update.weights, files.join(folder, state_dir, "weights"))
        write_table(update.evidence, files.join(folder, state_dir, "evidence"))
        log.info(
            "batch %d: %d flights learned, %d taken back",
            batch_id,
            update.rows,
            update.rows_taken_back,
        )
        return {
            "state": state_dir,
            "model_version": model.names[0] + 1,
            "flights": update.rows,
            "taken_back": update.rows_taken_back,
            "log_loss_before": update.log_loss_before,
        }

    def train_and_register(batch_id: int) -> None:
        if not journal.has(batch_id):
            journal.add(batch_id, train_on_batch(batch_id))
        entry = journal.read(batch_id)
        if entry["model_version"] is not None:
            weights = read_table(spark, files.join(folder, entry["state"], "weights"))
            if test is None:
                store.register(weights, store_path, entry["model_version"])
            else:
                release_version(weights, entry["model_version"], test, store_path)

    typed = cast_flight_fields(feed).withColumnRenamed("unique_carrier", "carrier_code")
    records = current_records(typed, [*FLIGHT_FEATURES.columns, "arr_delay"])
    return start_upsert(records, outcomes, every, then=train_and_register)


def stream_update_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the current model from each batch of outcomes, and return its weights.

    New versions are written to the output folder's copy of the model store. They are validated before
    release if the data folder has holdout flights.
    """
    folder = resolve_output_folder(spark, out_dir)
    store_path = files.join(folder, "model_store")
    store.seed_store(load(spark, data_dir, "model_weights"), store_path)
    has_test = files.exists(spark, table_path(data_dir, "holdout_flights"))
    test = load(spark, data_dir, "holdout_flights") if has_test else None
    start_model_updates(
        load_stream(spark, data_dir, "flight_feed"), store_path, folder, test=test
    ).awaitTermination()
    return store.current_version(store.read_store(spark, store_path)).table


def _get_outcome_changes(outcomes: KeyedTable, version: int) -> DataFrame:
    """Return the features and labels that this version added (sign 1) or retracted (sign -1)."""
    changes = outcomes.difference(version).filter(col("arr_delay").isNotNull())
    columns = ["flight_id", *FLIGHT_FEATURES.columns, LABEL]
    net_changes = (
        model_inputs(changes, ["flight_id", SIGN])
        .groupBy(*columns)
        .agg(F.sum(SIGN).alias(SIGN))
    )
    return net_changes.filter(col(SIGN) != 0)
