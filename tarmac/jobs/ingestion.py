"""Exactly-once ingestion of delivered files into the clean flights table.

Each run writes its flights, quarantined lines and ledger entries to its own directory, then commits by
recording that directory in a journal. Readers only see committed runs, so an interrupted run adds no
visible data and the next run processes its files again.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tarmac import files
from tarmac.operators.lookup import Lookup
from tarmac.plans import deliveries
from tarmac.plans.figures import is_late
from tarmac.sources.catalog import table_path
from tarmac.sources.deliveries import read_delivery_lines
from tarmac.sources.journal import Journal
from tarmac.sources.raw import read_carriers
from tarmac.sources.tables import read_table, write_table
from tarmac.workspace import cached, materialise, resolve_output_folder

FLIGHTS = "flights"
QUARANTINE = "quarantine"
LEDGER = "ledger"

_COUNTS = ("malformed_lines", "incomplete_lines", "stored_rows", "late_rows")


def read_ingested(spark: SparkSession, table: str, part: str = FLIGHTS) -> DataFrame:
    """Read the `FLIGHTS`, `QUARANTINE` or `LEDGER` output of all committed runs."""
    journal = _runs(spark, table)
    if journal.last_number() is None:
        raise FileNotFoundError(f"nothing has been ingested into {table}")
    return spark.read.parquet(
        *[
            files.join(table, journal.read(run_no), part)
            for run_no in range(journal.next_number())
        ]
    )


def ingest(
    spark: SparkSession, deliveries_path: str, carriers_path: str, table: str
) -> DataFrame:
    """Ingest the files not yet listed in the table's ledger and return the full ledger.

    The input is either text files or a Parquet table of their numbered lines. A file is 'rejected' if it lacks the
    expected header, 'resent' if it duplicates a previously loaded file (ignoring line order), and 'loaded' otherwise.
    """
    files.require_disjoint_paths(spark, [deliveries_path, carriers_path], [table])
    reader = (
        read_table if files.is_parquet(spark, deliveries_path) else read_delivery_lines
    )
    lines_df = reader(spark, deliveries_path)
    journal = _runs(spark, table)
    run_no = journal.next_number()
    new_files_df = materialise(
        deliveries.file_statuses(
            lines_df, read_ingested(spark, table, LEDGER) if run_no else None
        )
    )
    if run_no == 0 or not new_files_df.isEmpty():
        run_id = f"run-{uuid.uuid4().hex}"
        _ingest_new_files(
            lines_df,
            new_files_df,
            read_carriers(spark, carriers_path),
            files.join(table, run_id),
        )
        journal.add(run_no, run_id)
    return read_ingested(spark, table, LEDGER).select("file_name", "status", *_COUNTS)


def ingest_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each delivered file's clean flights exactly once, quarantining and counting invalid lines."""
    table = files.join(resolve_output_folder(spark, out_dir), "ingested")
    return ingest(
        spark,
        table_path(data_dir, "flight_lines"),
        table_path(data_dir, "carriers"),
        table,
    )


def _runs(spark: SparkSession, table: str) -> Journal:
    return Journal(spark, files.join(table, "_runs"))


def _ingest_new_files(
    lines_df: DataFrame, new_files_df: DataFrame, carriers: DataFrame, folder: str
) -> None:
    loaded_files = Lookup.measured(
        new_files_df.filter(col("status") == deliveries.LOADED).select("file_name")
    )
    with cached(
        deliveries.validate_records(
            loaded_files.attach(lines_df, ["file_name"], "left_semi"), carriers
        )
    ) as records_df:
        flights_df = write_table(
            deliveries.accepted_flights(records_df, carriers),
            files.join(folder, FLIGHTS),
        )
        quarantine_df = records_df.filter(col("reason") != "").select(
            "file_name", "line_no", "line", "reason"
        )
        quarantine_df = write_table(quarantine_df, files.join(folder, QUARANTINE))
    is_malformed = col("reason") == deliveries.MALFORMED
    false_col = lit(False)
    flags_df = quarantine_df.select(
        "file_name", is_malformed, ~is_malformed, false_col, false_col
    ).toDF("file_name", *_COUNTS)
    flags_df = flags_df.union(
        flights_df.select("file_name", false_col, false_col, lit(True), is_late())
    )
    counts_df = flags_df.groupBy("file_name").agg(
        *(count_if(name).alias(name) for name in _COUNTS)
    )
    write_table(
        new_files_df.join(counts_df, "file_name", "left").fillna(0, list(_COUNTS)),
        files.join(folder, LEDGER),
    )
