"""Data quality checks on the raw archive and carrier lookup, for issues that cleaning would otherwise hide."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tarmac.functions.measures import percent
from tarmac.functions.parsing import lenient_float
from tarmac.operators.cleaning import drop_incomplete
from tarmac.operators.lookup import Lookup
from tarmac.operators.reshaping import fill_missing_keys, stack
from tarmac.schemas import MEASURES, RECORD_FIELDS
from tarmac.workspace import create_local_dataframe, materialise

# Natural key of a departure: records that match on these fields describe the same one.
DEPARTURE_FIELDS = (
    "flight_year",
    "flight_month",
    "day_of_month",
    "crs_dep_time",
    "unique_carrier",
    "flight_num",
    "origin",
)


def audit_lookup(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Report how the lookup join drops, duplicates or merges flights for each carrier code in use.

    `status` is 'unlisted', 'ok' or 'repeated', and `shares_name` flags codes that the carrier report
    merges with another code. Both tables are aggregated by code before the join.
    """
    entry_counts = (
        carriers.filter(col("code").isNotNull()).groupBy("code", "description").count()
    )
    names_df = entry_counts.groupBy("description").agg(
        (count("*") > 1).alias("is_shared")
    )
    lookup_stats = (
        entry_counts.join(names_df, "description", "left")
        .groupBy(col("code").alias("unique_carrier"))
        .agg(
            F.sum("count").alias("lookup_rows"),
            bool_or("is_shared").alias("shares_name"),
        )
    )
    flight_counts = flights.groupBy("unique_carrier").agg(
        count("*").alias("flight_rows")
    )
    match_count = coalesce("lookup_rows", lit(0))
    return flight_counts.join(lookup_stats, "unique_carrier", "left").select(
        "unique_carrier",
        "flight_rows",
        match_count.alias("lookup_rows"),
        (col("flight_rows") * match_count).alias("joined_rows"),
        when(match_count == 0, "unlisted")
        .when(match_count == 1, "ok")
        .otherwise("repeated")
        .alias("status"),
        col("shares_name").eqNullSafe(True).alias("shares_name"),
    )


def profile_columns(
    flights: DataFrame,
    columns: Sequence[str] = RECORD_FIELDS,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Profile each column's null count, exact distinct count, unparseable measure count and numeric range.

    Value counts for all columns are computed in one scan. Measures are then parsed once per distinct value.
    """
    projections = []
    for position, name in enumerate(columns):
        is_integer = isinstance(flights.schema[name].dataType, IntegralType)
        integer, text = (col(name), lit(None)) if is_integer else (lit(None), col(name))
        projections.append(
            {
                "position": lit(position),
                "integer": integer.cast("bigint"),
                "text": text.cast("string"),
            }
        )
    value_counts = (
        stack(flights, [], projections).groupBy("position", "integer", "text").count()
    )

    name = lit(list(columns))[col("position")]
    is_null = col("integer").isNull() & col("text").isNull()
    is_measure = name.isin(*measures)
    numeric_value = when(
        is_measure, lenient_float(col("text")).cast("double")
    ).otherwise(col("integer").cast("double"))
    profile = value_counts.groupBy(name.alias("column_name")).agg(
        F.sum(when(is_null, col("count"))).alias("null_values"),
        count_if(~is_null).alias("distinct_values"),
        F.sum(when(is_measure & ~is_null & numeric_value.isNull(), col("count"))).alias(
            "unreadable_values"
        ),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )
    all_columns = create_local_dataframe(
        flights.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return fill_missing_keys(
        all_columns, profile, ["null_values", "distinct_values", "unreadable_values"]
    )


def check_split_leakage(split_df: DataFrame) -> DataFrame:
    """Count each carrier's test rows whose departure also appears in the training set.

    Rows are split by id, so a departure recorded under two ids can land in both sets and leak training
    data into the test set. Rows with a null departure field are never counted as leaked.
    """
    is_train = col("split") == "train"
    departures = split_df.groupBy(*DEPARTURE_FIELDS).agg(
        count_if(~is_train).alias("tested"), bool_or(is_train).alias("trained")
    )
    has_complete_key = reduce(
        and_, [col(name).isNotNull() for name in DEPARTURE_FIELDS]
    )
    test_rows = F.sum("tested")
    leaked_rows = F.sum(
        when(has_complete_key & col("trained"), col("tested")).otherwise(0)
    )
    return departures.groupBy(col("unique_carrier").alias("carrier_code")).agg(
        test_rows.alias("test_rows"),
        leaked_rows.alias("leaked_rows"),
        percent(leaked_rows, test_rows).alias("leaked_pct"),
    )


def find_duplicate_departures(flights: DataFrame) -> DataFrame:
    """Find departures with multiple records and return their first and last id and number of distinct `variants`.

    Records with a missing departure field are excluded. Exact duplicates count as one variant. Duplicates
    are rare, so departures are first counted by key hash, and only records with a repeated hash are compared
    in full. Records are aggregated rather than compared pairwise, however many duplicates a departure has.
    """
    hashed_df = drop_incomplete(flights, DEPARTURE_FIELDS).withColumn(
        "departure", xxhash64(*DEPARTURE_FIELDS)
    )
    duplicate_hashes = materialise(
        hashed_df.groupBy("departure").count().filter(col("count") > 1).drop("count")
    )
    candidates = Lookup.measured(duplicate_hashes).attach(
        hashed_df, ["departure"], "left_semi"
    )
    variants = candidates.groupBy(*RECORD_FIELDS).agg(
        F.min("flight_id").alias("first_id"),
        F.max("flight_id").alias("last_id"),
        count("*").alias("copies"),
    )
    departures = variants.groupBy(*DEPARTURE_FIELDS).agg(
        F.min("first_id").alias("first_flight_id"),
        F.max("last_id").alias("last_flight_id"),
        F.sum("copies").alias("records"),
        count("*").alias("variants"),
    )
    return departures.filter(col("records") > 1).drop(*DEPARTURE_FIELDS)
