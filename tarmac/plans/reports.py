"""Standard reports on delays, traffic and cancellations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    desc,
    grouping,
    when,
)

from tarmac.functions.measures import rounded_ratio
from tarmac.plans.cleaning import cast_flight_fields, with_carriers
from tarmac.plans.figures import figures
from tarmac.workspace import materialise


@dataclass(frozen=True)
class Report:
    """A set of metrics grouped by one key, including null keys, and published under `name`."""

    name: str
    key: str
    figures: tuple[str, ...]
    largest_first: str | None = None

    def of(self, clean_df: DataFrame) -> DataFrame:
        """Aggregate `clean_df` into the report's rows. Supports streaming."""
        return clean_df.groupBy(self.key).agg(*figures(*self.figures))

    def order(self) -> list[Column]:
        """Return the sort order for publishing. Ties are broken by the key, nulls first."""
        metric_order = [desc(self.largest_first)] if self.largest_first else []
        return [*metric_order, asc_nulls_first(self.key)]


DAILY_REPORT = Report(
    "daily_trends", "flight_date", ("avg_dep_delay", "avg_arr_delay", "total_flights")
)
# Carriers are grouped by name, so codes that share a name are reported together.
CARRIER_REPORT = Report(
    "carrier_stats_named",
    "carrier_name",
    ("avg_arr_delay", "total_flights", "cancel_rate"),
    "total_flights",
)
AIRPORT_REPORT = Report(
    "airport_stats", "origin", ("total_departures", "avg_dep_delay"), "total_departures"
)
STANDARD_REPORTS = (DAILY_REPORT, CARRIER_REPORT, AIRPORT_REPORT)

# Dashboard dimensions and their single-letter codes in `grouped_by`.
_DASHBOARD_DIMENSIONS = {"flight_year": "y", "carrier_name": "c", "origin": "o"}


def build_standard_reports(clean_df: DataFrame) -> dict[Report, DataFrame]:
    """Build all standard reports from a single scan of the flights."""
    keys = [report.key for report in STANDARD_REPORTS]
    metric_names = dict.fromkeys(
        name for report in STANDARD_REPORTS for name in report.figures
    )
    grouped_by = coalesce(*[when(grouping(key) == 0, key) for key in keys]).alias(
        "grouped_by"
    )
    agg_df = materialise(
        clean_df.groupingSets([[key] for key in keys], *keys).agg(
            grouped_by, *figures(*metric_names)
        )
    )
    return {
        report: agg_df.filter(col("grouped_by") == report.key).select(
            report.key, *report.figures
        )
        for report in STANDARD_REPORTS
    }


def compute_cancellation_rates(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compute cancellation rates per carrier name over all flights. Unmatched carriers are grouped under null.

    The carrier report understates cancellations because cleaning drops flights without an arrival delay.
    """
    joined_df = with_carriers(cast_flight_fields(flights), carriers)
    return joined_df.groupBy("carrier_name").agg(
        *figures("total_flights", "cancelled_flights", "cancel_rate", "avg_arr_delay")
    )


def compute_subtotals(clean_df: DataFrame) -> DataFrame:
    """Compute a cube of metrics over year, carrier name and origin.

    `grouped_by` identifies the grouping set with the letters y, c and o, or 'all' for the grand total. This
    distinguishes subtotals from null keys. Flights are pre-aggregated at the finest grain before the cube.
    """
    additive_metrics = (
        "total_flights",
        "late_flights",
        "dep_delay_sum",
        "dep_delay_count",
        "arr_delay_sum",
        "arr_delay_count",
    )
    pre_agg_df = clean_df.groupBy(*_DASHBOARD_DIMENSIONS).agg(
        *figures(*additive_metrics)
    )
    dimension_codes = [
        when(grouping(name) == 0, code) for name, code in _DASHBOARD_DIMENSIONS.items()
    ]
    cube_df = pre_agg_df.cube(*_DASHBOARD_DIMENSIONS).agg(
        concat_ws("", *dimension_codes).alias("letters"),
        *[F.sum(name).alias(name) for name in additive_metrics],
    )
    return cube_df.select(
        when(col("letters") == "", "all").otherwise(col("letters")).alias("grouped_by"),
        *_DASHBOARD_DIMENSIONS,
        "total_flights",
        "late_flights",
        rounded_ratio(col("dep_delay_sum"), col("dep_delay_count")).alias(
            "avg_dep_delay"
        ),
        rounded_ratio(col("arr_delay_sum"), col("arr_delay_count")).alias(
            "avg_arr_delay"
        ),
    )
