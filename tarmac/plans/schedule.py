"""Feature preparation and prediction summaries for upcoming flights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from tarmac.models.features import FLIGHT_FEATURES
from tarmac.operators.ranking import top_per_group
from tarmac.plans.cleaning import cast_flight_fields


def build_schedule_features(schedule: DataFrame) -> DataFrame:
    """Return the id, year, date and features of each schedule row. Supports streaming.

    The carrier code is used as is, without the lookup: a code unseen in training adds nothing to the margin.
    """
    typed_df = cast_flight_fields(schedule).withColumnRenamed(
        "unique_carrier", "carrier_code"
    )
    return typed_df.select(
        "flight_id", "flight_year", "flight_date", *FLIGHT_FEATURES.columns
    )


def scheduled_flights(schedule: DataFrame) -> DataFrame:
    """Return the output of `build_schedule_features` with redelivered rows deduplicated."""
    return build_schedule_features(schedule).distinct()


def get_highest_risk_flights(scored_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` flights most likely to be late for each non-null origin and date."""
    valid_df = scored_df.filter(
        col("origin").isNotNull() & col("flight_date").isNotNull()
    )
    ranked_df = top_per_group(
        valid_df, ["origin", "flight_date"], [desc("margin"), col("flight_id")], top_n
    )
    return ranked_df.select(
        "origin", "flight_date", "place", "flight_id", "probability"
    )


def lateness_outlook(scored_df: DataFrame) -> DataFrame:
    """Compute the expected and flagged late flight counts per origin and date. Supports streaming."""
    return scored_df.groupBy("origin", "flight_date").agg(
        count("*").alias("scored_flights"),
        F.sum("probability").alias("expected_late"),
        count_if(col("prediction") == 1).alias("flagged_flights"),
    )
