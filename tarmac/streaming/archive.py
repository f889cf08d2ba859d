"""Streaming jobs that update the training table and the daily report from incoming flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarmac import files
from tarmac.operators.sampling import SAMPLE_FRACTION, SEED, sample_rows
from tarmac.plans.cleaning import clean_flights, model_inputs
from tarmac.plans.deliveries import parse_line_fields
from tarmac.plans.reports import DAILY_REPORT
from tarmac.sources.catalog import load, load_stream
from tarmac.sources.keyed_table import KeyedTable
from tarmac.sources.tables import read_table
from tarmac.streaming.runner import start_append, start_upsert
from tarmac.workspace import resolve_output_folder

TRAINING_SET = "training_set"


def daily_report_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, files.join(folder, "live_daily_report"), [DAILY_REPORT.key]
    )


def start_training_set(
    lines: DataFrame,
    carriers: DataFrame,
    folder: str,
    every: str | None = None,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> StreamingQuery:
    """Append a labelled sample of incoming CSV lines to a Parquet table. Only sampled lines are parsed."""
    records = parse_line_fields(sample_rows(lines, fraction, seed, key="line_id"))
    return start_append(
        model_inputs(clean_flights(records, carriers), ["line_id"]),
        folder,
        TRAINING_SET,
        every,
    )


def start_daily_report(
    flights: DataFrame, carriers: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the daily report to match the batch report. State is limited to a few sums per date."""
    report = DAILY_REPORT.of(clean_flights(flights, carriers))
    return start_upsert(report, daily_report_table(flights.sparkSession, folder), every)


def stream_prepare_training_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a 10% sample of the clean flights in each CSV delivery to the labelled training table."""
    folder = resolve_output_folder(spark, out_dir)
    lines = load_stream(spark, data_dir, "flight_lines")
    carriers = load(spark, data_dir, "carriers")
    start_training_set(lines, carriers, folder).awaitTermination()
    return read_table(spark, files.join(folder, TRAINING_SET))


def stream_daily_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the daily delay report from flight records, which may arrive out of date order."""
    folder = resolve_output_folder(spark, out_dir)
    flights = load_stream(spark, data_dir, "flights")
    carriers = load(spark, data_dir, "carriers")
    start_daily_report(flights, carriers, folder).awaitTermination()
    return daily_report_table(spark, folder).read()
