"""Read raw flights and carriers from Parquet or CSV, detecting the format automatically."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from tarmac import files
from tarmac.functions.hashing import serialize_row
from tarmac.schemas import CSV_COLUMNS, RECORD_FIELDS
from tarmac.sources.tables import read_csv, read_table, rename_columns

# No report or model in the three pipeline stages uses these columns, so an extract may omit them.
_OPTIONAL_FIELDS = ("flight_num", "tail_num", "dest")


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """Read `flight_id` and the record fields by name, ignoring any other columns.

    CSV fields remain strings until cleaning, which avoids a schema inference pass. A record
    without a parseable id gets a hash of its fields as a surrogate key, so sampling is reproducible
    and duplicates stay on the same side of the train/test split. If identical records represent
    distinct flights, run the stages without a key instead.
    """
    flights = rename_columns(
        _read_raw_csv(spark, path), {"FlightId": "flight_id", **CSV_COLUMNS}
    )
    missing = [
        name for name in (*_OPTIONAL_FIELDS, "flight_id") if name not in flights.columns
    ]
    flights = flights.withColumns({name: lit(None).cast("string") for name in missing})
    _require_columns(flights, RECORD_FIELDS, path)

    flight_id = col("flight_id").try_cast("bigint")
    if dict(flights.dtypes)["flight_id"] == "string":
        flight_id = coalesce(
            flight_id, xxhash64(serialize_row(*map(col, RECORD_FIELDS)))
        )
    return flights.select(flight_id.alias("flight_id"), *RECORD_FIELDS)


def read_carriers(spark: SparkSession, path: str) -> DataFrame:
    """Read the carrier lookup table as `code` and `description`."""
    carriers = _read_raw_csv(spark, path, multiLine=True)
    carriers = rename_columns(carriers, {"Code": "code", "Description": "description"})
    _require_columns(carriers, ("code", "description"), path)
    return carriers.select("code", "description")


def _read_raw_csv(spark: SparkSession, path: str, **csv_options: bool) -> DataFrame:
    if files.is_parquet(spark, path):
        return read_table(spark, path)
    return read_csv(spark, path, inferSchema=False, **csv_options)


def _require_columns(df: DataFrame, required_columns: Iterable[str], path: str) -> None:
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
