"""Order-dependent operators that avoid sorting a whole table or group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tarmac.functions.bands import log_band
from tarmac.operators.lookup import Lookup
from tarmac.workspace import create_local_dataframe, materialise

# This resolution gives about 2^17 bands, each with at most about 2^15 distinct 32-bit floats.
_MEDIAN_BANDS_PER_OCTAVE = 2**8


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the `order` columns, with nulls sorting lowest. Supports streaming.

    Implemented as an aggregation, so each task shuffles one row per key regardless of key frequency.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with their 1-based rank in `place`.

    Spark applies the `row_number` limit in every task before the shuffle, so only the top rows
    of a large group are shuffled.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= limit)


def exact_median(counts: DataFrame, key: str, value: str, weight: str) -> DataFrame:
    """Compute the exact `median` per non-null key, where each row represents `weight` occurrences of a value.

    For an even count, the median is the mean of the two middle values. Per-band totals identify the value bands
    that contain the median. Only those are sorted, which avoids sending all of a key's values to one task.
    """
    size = col("size")
    offset = col("before")
    total = col("total")
    key_window = Window.partitionBy(key)
    band_window = Window.partitionBy(key, "band").orderBy(value)
    banded = counts.select(
        key, value, weight, log_band(col(value), _MEDIAN_BANDS_PER_OCTAVE).alias("band")
    )
    median_bands = (
        banded.groupBy(key, "band")
        .agg(F.sum(weight).alias("size"))
        .withColumn("before", F.sum(size).over(key_window.orderBy("band")) - size)
        .withColumn("total", F.sum(size).over(key_window))
        .filter((2 * offset <= total) & (2 * (offset + size) >= total))
    )
    ranked = banded.join(median_bands, [key, "band"]).withColumn(
        "reached", offset + F.sum(weight).over(band_window)
    )
    as_double = col(value).cast("double")
    twice_cumsum = 2 * col("reached")
    low = F.min(when(twice_cumsum >= total, as_double))
    high = F.min(when(twice_cumsum > total, as_double))
    return ranked.groupBy(key).agg(((low + high) / 2).alias("median"))


def running_totals(
    df: DataFrame, order: Sequence[Column], totals: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add integer running totals over the entire table and return the result with the grand totals.

    The table is range-partitioned, and each partition is summed independently and offset by the totals
    of the preceding partitions. Range bounds are sampled, so the partitioned table is materialised before
    it is read twice. Rows that tie on `order` share a partition, so aggregate them first.
    """
    partitioned = materialise(
        df.repartitionByRange(*order).withColumns(
            {
                "_slice": spark_partition_id(),
                **{name: value.cast("bigint") for name, value in totals.items()},
            }
        )
    )
    partition_totals = (
        partitioned.groupBy("_slice")
        .agg(*[F.sum(name).alias(name) for name in totals])
        .collect()
    )

    cumulative, offsets = dict.fromkeys(totals, 0), []
    for row in sorted(partition_totals):
        offsets.append((row["_slice"], *cumulative.values()))
        cumulative = {
            name: total + (row[name] or 0) for name, total in cumulative.items()
        }
    offset_cols = [f"_before_{name}" for name in totals]
    schema = ", ".join(["_slice int", *[f"{name} bigint" for name in offset_cols]])
    # The lookup has one row per shuffle partition, regardless of table size.
    offset_lookup = Lookup(
        create_local_dataframe(df.sparkSession, offsets, schema), small=True
    )

    window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = partitioned.withColumns(
        {name: coalesce(F.sum(name).over(window), lit(0)) for name in totals}
    )
    global_totals = offset_lookup.attach(local_totals, ["_slice"]).withColumns(
        {
            name: col(name) + col(offset)
            for name, offset in zip(totals, offset_cols, strict=True)
        }
    )
    return global_totals.drop("_slice", *offset_cols), cumulative
