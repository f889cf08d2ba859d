"""Reporting jobs on cleaned flight data for dashboards and analysts."""

from pyspark.sql import DataFrame, SparkSession

from tarmac import files
from tarmac.jobs.inputs import load_clean
from tarmac.plans import reports, trends
from tarmac.plans.network import compute_hub_reachability
from tarmac.plans.reports import AIRPORT_REPORT, CARRIER_REPORT, DAILY_REPORT, Report
from tarmac.sources.catalog import load
from tarmac.sources.tables import write_csv, write_report
from tarmac.workspace import resolve_output_folder


def publish(report: Report, df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the report's CSV file in `folder` and return the written rows with their `row_no`."""
    return write_report(df, files.join(folder, report.name), report.order())


def daily_delay_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish mean departure delay, mean arrival delay and flight count per day, sorted by date."""
    return publish(
        DAILY_REPORT,
        DAILY_REPORT.of(load_clean(spark, data_dir)),
        resolve_output_folder(spark, out_dir),
    )


def carrier_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish mean arrival delay, flight count and cancellation rate per carrier, busiest first."""
    return publish(
        CARRIER_REPORT,
        CARRIER_REPORT.of(load_clean(spark, data_dir)),
        resolve_output_folder(spark, out_dir),
    )


def airport_traffic_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish departure count and mean departure delay per airport, busiest first."""
    return publish(
        AIRPORT_REPORT,
        AIRPORT_REPORT.of(load_clean(spark, data_dir)),
        resolve_output_folder(spark, out_dir),
    )


def dashboard_subtotals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a cube of flight counts and delays by year, carrier and airport as CSV."""
    subtotals = reports.compute_subtotals(load_clean(spark, data_dir))
    return write_csv(
        subtotals,
        files.join(resolve_output_folder(spark, out_dir), "dashboard_subtotals"),
    )


def cancellation_rate_all_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's cancellation rate from raw data, since cleaning drops most cancelled flights."""
    return reports.compute_cancellation_rates(
        load(spark, data_dir, "flights"), load(spark, data_dir, "carriers")
    )


def late_rate_by_departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late-arrival rate by day of week and scheduled departure hour."""
    return trends.lateness_by_weekday_and_hour(load_clean(spark, data_dir))


def carrier_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's monthly late-arrival rate year over year."""
    return trends.compute_monthly_trend(load_clean(spark, data_dir))


def route_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flight count, distinct carrier count, and mean and median arrival delay per route."""
    return trends.routes(load_clean(spark, data_dir))


def rolling_airport_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's daily departure delay with its seven-day rolling mean to identify disruptions."""
    return trends.compute_rolling_departure_delay(load_clean(spark, data_dir))


def worst_airports_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten airports with the highest late-arrival rate in each year."""
    return trends.rank_airports_by_late_rate(load_clean(spark, data_dir))


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's late-arrival rate across a range of delay thresholds."""
    return trends.lateness_by_threshold(load_clean(spark, data_dir))


def legs_from_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum legs from each carrier's hub to every reachable airport, for delay propagation analysis."""
    return compute_hub_reachability(load(spark, data_dir, "flights"))
