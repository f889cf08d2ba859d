"""Transform raw flight records into the clean, labelled flights used by reports and models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, struct, when

from tarmac.functions.logistic import threshold_label
from tarmac.functions.measures import percent
from tarmac.functions.parsing import date_from_parts
from tarmac.models.features import FLIGHT_FEATURES, LABEL
from tarmac.operators.cleaning import as_integer, has_float, cast_numeric_columns
from tarmac.operators.lookup import enrich
from tarmac.operators.sampling import SAMPLE_FRACTION, SEED, sample_rows
from tarmac.plans.figures import is_cancelled
from tarmac.schemas import FLOAT_FIELDS, INTEGER_FIELDS, LATE_THRESHOLD_MINUTES

# A clean flight must have all of these fields and a carrier that exists in the lookup table.
REQUIRED_FIELDS = (
    "arr_delay",
    "flight_month",
    "day_of_month",
    "distance",
    "crs_dep_time",
    "origin",
)


def flight_date() -> Column:
    """Return the scheduled date, or null if it is incomplete or invalid."""
    return date_from_parts(col("flight_year"), col("flight_month"), col("day_of_month"))


def carrier_lookup(carriers: DataFrame) -> DataFrame:
    return carriers.select(
        col("code").alias("carrier_code"), col("description").alias("carrier_name")
    )


def with_carriers(
    flights: DataFrame, carriers: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `carrier_code` and `carrier_name`.

    Codes must match exactly. The lookup table is not deduplicated, so a duplicate code duplicates its flights.
    """
    return enrich(
        flights, carrier_lookup(carriers), "unique_carrier", "carrier_code", how
    )


def cast_flight_fields(flights: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Cast the numeric record fields that are present and add `flight_date`.

    Unparseable values become null. Only rows missing a `required` field are dropped.
    """
    float_cols = [name for name in FLOAT_FIELDS if name in flights.columns]
    integer_cols = [name for name in INTEGER_FIELDS if name in flights.columns]
    return cast_numeric_columns(flights, float_cols, integer_cols, required).withColumn(
        "flight_date", flight_date()
    )


def clean_flights(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return typed flights that have every required field and a known carrier.

    Values are not validated further: duplicates, invalid dates and unusual codes are kept. Most cancelled flights
    are dropped because they have no arrival delay.
    """
    return with_carriers(
        cast_flight_fields(flights, REQUIRED_FIELDS), carriers, "inner"
    )


def with_rejection_reasons(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of the `clean_flights` checks a record fails; empty if it is valid."""
    carrier_codes = carriers.select(col("code").alias("carrier_code")).distinct()
    checks = {
        "arr_delay": has_float(flights, "arr_delay"),
        "flight_month": as_integer(flights, "flight_month").isNotNull(),
        "day_of_month": as_integer(flights, "day_of_month").isNotNull(),
        "distance": has_float(flights, "distance"),
        "crs_dep_time": has_float(flights, "crs_dep_time"),
        "carrier": col("carrier_code").isNotNull(),
        "origin": col("origin").isNotNull(),
    }
    reasons = concat_ws(",", *[when(~check, name) for name, check in checks.items()])
    joined = enrich(flights, carrier_codes, "unique_carrier", "carrier_code")
    return joined.select(*flights.columns, reasons.alias("reasons"))


def rejected_flights(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return the records that `clean_flights` drops, unchanged, with their rejection `reasons`."""
    return with_rejection_reasons(flights, carriers).filter(col("reasons") != "")


def monthly_rejections(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Summarise the records rejected by cleaning for each month.

    A cancelled flight is expected to have no arrival delay. All other rejections are `unexpected`, and
    `main_reasons` holds their most frequent `reasons` value, with ties broken by ascending code point order.
    """
    record_count = col("count")
    is_rejected = col("reasons") != ""
    is_expected = (col("reasons") == "arr_delay") & is_cancelled()
    reason_counts = (
        with_rejection_reasons(flights, carriers)
        .groupBy(
            "flight_year",
            "flight_month",
            "reasons",
            (is_rejected & ~is_expected).alias("unexpected"),
        )
        .count()
    )
    is_unexpected = col("unexpected")
    rejected_count = F.sum(when(is_rejected, record_count).otherwise(0))
    return reason_counts.groupBy("flight_year", "flight_month").agg(
        F.sum(record_count).alias("records"),
        rejected_count.alias("rejected_records"),
        percent(rejected_count, F.sum(record_count)).alias("rejected_pct"),
        F.sum(when(is_unexpected, record_count).otherwise(0)).alias(
            "unexpected_records"
        ),
        F.min(when(is_unexpected, struct(-record_count, "reasons")))["reasons"].alias(
            "main_reasons"
        ),
    )


def model_inputs(
    clean_df: DataFrame,
    passthrough_cols: Sequence[str] = ("flight_id",),
    threshold: float = LATE_THRESHOLD_MINUTES,
) -> DataFrame:
    """Select `passthrough_cols`, the features, the arrival delay and the label (1.0 if late, otherwise 0.0)."""
    label = threshold_label(col("arr_delay"), threshold).alias(LABEL)
    return clean_df.select(
        *passthrough_cols, *FLIGHT_FEATURES.columns, "arr_delay", label
    )


def training_sample(
    flights: DataFrame,
    carriers: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
    key: str | None = "flight_id",
) -> DataFrame:
    """Return a reproducible labelled sample of the clean flights.

    With a key, sampling depends only on that key, so it runs first and only the sampled rows are cleaned.
    Without a key, each clean row is sampled independently, including duplicates.
    """
    if key is None:
        return sample_rows(
            model_inputs(clean_flights(flights, carriers), []), fraction, seed
        )
    return model_inputs(
        clean_flights(sample_rows(flights, fraction, seed, key), carriers), [key]
    )
