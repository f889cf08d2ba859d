"""Approximate metrics from sketches or samples, for cases where exact aggregation is too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    when,
    xxhash64,
)

from tarmac.functions.hashing import serialize_row
from tarmac.operators.sampling import SAMPLE_FRACTION, SEED, sample_rows
from tarmac.plans.cleaning import REQUIRED_FIELDS, cast_flight_fields, with_carriers
from tarmac.plans.figures import figures, is_late

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A percentile's rank error is at most the group's row count divided by this value.
_RANK_ACCURACY = 5_000

# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB per group.
_SKETCH_BITS = 14

# Maximum number of aircraft tracked by a frequent-items sketch. This capacity takes a few megabytes.
TRACKED_AIRCRAFT = 20_000
# The sketch overcounts by at most this factor times its input row count, divided by its capacity.
_OVERCOUNT_FACTOR = 2.625


def delay_percentiles(clean_df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 arrival delay per origin. Each is an observed value, not interpolated."""
    percentiles = percentile_approx(
        col("arr_delay").cast("double"), list(_PERCENTILES.values()), _RANK_ACCURACY
    )
    airport_stats = clean_df.groupBy("origin").agg(
        *figures("total_flights"), percentiles.alias("delays")
    )
    return airport_stats.select(
        "origin",
        "total_flights",
        *[col("delays")[i].alias(name) for i, name in enumerate(_PERCENTILES)],
    )


def distinct_traffic(flights: DataFrame) -> DataFrame:
    """Estimate distinct aircraft and routes per carrier and year. Rows with a null year cover all years.

    The overall estimates merge the yearly sketches, so the flights are scanned once. Values are hashed
    first because the sketch ignores empty strings.
    """
    tail_num = col("tail_num")
    origin = col("origin")
    dest = col("dest")
    hash_exprs = {
        "aircraft": when(tail_num.isNotNull(), xxhash64(tail_num)),
        "routes": when(
            origin.isNotNull() & dest.isNotNull(), xxhash64(serialize_row(origin, dest))
        ),
    }
    yearly_sketches = (
        flights.filter(
            col("unique_carrier").isNotNull() & col("flight_year").isNotNull()
        )
        .select(
            "unique_carrier",
            "flight_year",
            *[expr.alias(name) for name, expr in hash_exprs.items()],
        )
        .groupBy("unique_carrier", "flight_year")
        .agg(
            *figures("total_flights"),
            *[hll_sketch_agg(name, _SKETCH_BITS).alias(name) for name in hash_exprs],
        )
    )
    grouping_sets = [["unique_carrier", "flight_year"], ["unique_carrier"]]
    return yearly_sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("total_flights").alias("total_flights"),
        *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in hash_exprs],
    )


def busiest_aircraft(
    flights: DataFrame, places: int = 10, tracked: int = TRACKED_AIRCRAFT
) -> DataFrame:
    """Estimate the top aircraft by record count per year. Rows with a null year cover all years.

    Each task emits one frequent-items sketch per year regardless of fleet size, and the overall ranking
    merges the yearly sketches. `est_flights` is never below the true count nor more than `max_overcount`
    above it, and is exact while a sketch has seen at most `tracked` aircraft. Aircraft whose counts are
    within the error bound are omitted, so a large, evenly used fleet yields fewer than `places` rows.
    """
    valid_df = flights.filter(
        col("tail_num").isNotNull() & col("flight_year").isNotNull()
    )
    sketch = call_function("approx_top_k_accumulate", "tail_num", lit(tracked))
    yearly_sketches = valid_df.groupBy("flight_year").agg(
        count("*").alias("rows"), sketch.alias("sketch")
    )
    merged = call_function("approx_top_k_combine", "sketch", lit(tracked))
    rollup_df = yearly_sketches.rollup("flight_year").agg(
        F.sum("rows").alias("rows"), merged.alias("sketch")
    )
    estimate_sql = f"approx_top_k_estimate(sketch, {tracked})"
    ranked = F.expr(
        f"sort_array(transform({estimate_sql}, one -> struct(-one.count AS negated, one.item AS tail)))"
    )
    top_df = rollup_df.select(
        "flight_year",
        "rows",
        posexplode(F.slice(ranked, 1, places)).alias("before", "aircraft"),
    )
    return top_df.select(
        "flight_year",
        (col("before") + 1).alias("place"),
        col("aircraft.tail").alias("tail_num"),
        (-col("aircraft.negated")).alias("est_flights"),
        floor(_OVERCOUNT_FACTOR * col("rows") / tracked).alias("max_overcount"),
    )


def estimate_carrier_stats(
    flights: DataFrame,
    carriers: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Estimate each carrier's clean flight count and late rate (with its standard error) from a sample.

    Sampling runs after the join, so rows fanned out by duplicate carrier codes are sampled independently,
    as the standard error assumes. It runs before casting, so only sampled rows are parsed.
    """
    sample_df = cast_flight_fields(
        sample_rows(with_carriers(flights, carriers, "inner"), fraction, seed),
        REQUIRED_FIELDS,
    )
    row_count = count("*")
    late_rate = count_if(is_late()) / count("*")
    return sample_df.groupBy("carrier_code").agg(
        row_count.alias("sample_rows"),
        F.round(row_count / fraction).cast("bigint").alias("est_flights"),
        late_rate.alias("est_late_share"),
        sqrt((1 - fraction) * late_rate * (1 - late_rate) / row_count).alias(
            "std_error"
        ),
    )
