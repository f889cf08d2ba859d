"""Flight delay trends by time and location. All window functions run over aggregates, not individual flights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    make_date,
    struct,
    unix_date,
    weekday,
    when,
)

from tarmac.functions.measures import DECIMAL_PLACES, percent, rounded_ratio
from tarmac.functions.parsing import clock_hour
from tarmac.operators.ranking import exact_median, top_per_group
from tarmac.operators.reshaping import stack
from tarmac.plans.figures import figures, is_late
from tarmac.workspace import materialise

LATENESS_THRESHOLDS = (0, 15, 30, 60, 120, 180)


def lateness_by_weekday_and_hour(clean_df: DataFrame) -> DataFrame:
    """Aggregate delays by `week_day` (1 is Monday) and scheduled `dep_hour`; each is null for invalid input."""
    return clean_df.groupBy(
        (weekday("flight_date") + 1).alias("week_day"),
        clock_hour(col("crs_dep_time")).alias("dep_hour"),
    ).agg(*figures("total_flights", "late_flights", "late_pct", "avg_arr_delay"))


def compute_monthly_trend(clean_df: DataFrame) -> DataFrame:
    """Compute monthly metrics per carrier, with the late percentage for the same month a year earlier, if any."""
    monthly = (
        clean_df.filter(col("flight_date").isNotNull())
        .groupBy("carrier_code", "flight_year", "flight_month")
        .agg(*figures("total_flights", "avg_arr_delay", "late_pct"))
    )
    prior_year = (
        Window.partitionBy("carrier_code", "flight_month")
        .orderBy("flight_year")
        .rangeBetween(-1, -1)
    )
    return monthly.select(
        "carrier_code",
        make_date("flight_year", "flight_month", lit(1)).alias("month_start"),
        "total_flights",
        "avg_arr_delay",
        "late_pct",
        F.max("late_pct").over(prior_year).alias("late_pct_year_before"),
    )


def routes(clean_df: DataFrame) -> DataFrame:
    """Compute flight and carrier counts, late percentage, and mean and exact median arrival delay per route.

    All metrics derive from a single pre-aggregation of flight counts by route, carrier and delay.
    """
    # A struct join key is null-safe, so routes with a null dest still match.
    route = struct("origin", "dest").alias("route")
    counts = materialise(
        clean_df.groupBy("origin", "dest", "carrier_code", "arr_delay")
        .agg(count("*").alias("flights"))
        .select(route, "carrier_code", "arr_delay", "flights")
    )
    flights = col("flights")
    totals = counts.groupBy("route").agg(
        F.sum(flights).alias("total_flights"),
        count_distinct("carrier_code").alias("carrier_count"),
        rounded_ratio(
            F.sum(flights * col("arr_delay").cast("double")), F.sum(flights)
        ).alias("avg_arr_delay"),
        percent(F.sum(when(is_late(), flights).otherwise(0)), F.sum(flights)).alias(
            "late_pct"
        ),
    )
    return totals.join(
        exact_median(counts, "route", "arr_delay", "flights"), "route"
    ).select(
        "route.*",
        "total_flights",
        "carrier_count",
        "avg_arr_delay",
        F.round("median", DECIMAL_PLACES).alias("median_arr_delay"),
        "late_pct",
    )


def compute_rolling_departure_delay(clean_df: DataFrame, days: int = 7) -> DataFrame:
    """Compute departure counts and mean delay per airport, daily and over a trailing window of `days` calendar days.

    The window includes the current day. The rolling mean is weighted by flight count, so busy days contribute more.
    """
    daily = (
        clean_df.filter(col("flight_date").isNotNull())
        .groupBy("origin", "flight_date")
        .agg(*figures("total_departures", "dep_delay_sum", "dep_delay_count"))
    )
    window = (
        Window.partitionBy("origin")
        .orderBy(unix_date("flight_date"))
        .rangeBetween(1 - days, 0)
    )
    delay_sum = col("dep_delay_sum")
    delay_count = col("dep_delay_count")
    return daily.select(
        "origin",
        "flight_date",
        col("total_departures").alias("departures"),
        rounded_ratio(delay_sum, delay_count).alias("avg_dep_delay"),
        F.sum("total_departures").over(window).alias(f"departures_{days}d"),
        rounded_ratio(
            F.sum(delay_sum).over(window), F.sum(delay_count).over(window)
        ).alias(f"avg_dep_delay_{days}d"),
    )


def rank_airports_by_late_rate(
    clean_df: DataFrame, top_n: int = 10, min_flights: int = 30
) -> DataFrame:
    """Return each year's `top_n` airports by late rate, among those with at least `min_flights` flights."""
    airports = (
        clean_df.filter(col("flight_year").isNotNull())
        .groupBy("flight_year", "origin")
        .agg(*figures("total_flights", "late_flights", "late_pct"))
        .filter(col("total_flights") >= min_flights)
    )
    order_by = [
        desc(col("late_flights") / col("total_flights")),
        desc("total_flights"),
        col("origin"),
    ]
    ranked = top_per_group(airports, ["flight_year"], order_by, top_n)
    return ranked.select(
        "flight_year", "place", "origin", "total_flights", "late_flights", "late_pct"
    )


def lateness_by_threshold(
    clean_df: DataFrame, thresholds: Sequence[int] = LATENESS_THRESHOLDS
) -> DataFrame:
    """Compute each carrier's count and percentage of flights whose arrival delay exceeds each threshold."""
    late_counts = [
        count_if(col("arr_delay") > minutes).alias(f"above_{i}")
        for i, minutes in enumerate(thresholds)
    ]
    carrier_counts = clean_df.groupBy("carrier_code").agg(
        *figures("total_flights"), *late_counts
    )
    projections = [
        {
            "threshold_minutes": lit(minutes),
            "total_flights": col("total_flights"),
            "late_flights": col(f"above_{i}"),
        }
        for i, minutes in enumerate(thresholds)
    ]
    unpivoted = stack(carrier_counts, ["carrier_code"], projections)
    return unpivoted.withColumn(
        "late_pct", percent(col("late_flights"), col("total_flights"))
    )
