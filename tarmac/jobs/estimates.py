"""Sampling jobs and approximate statistics computed from samples and sketches."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.jobs.inputs import load_clean
from tarmac.operators.sampling import assign_split, sample_rows
from tarmac.plans import estimates
from tarmac.sources.catalog import load


def random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded 10% random sample of the flight archive, without a sampling key."""
    return sample_rows(load(spark, data_dir, "flights"))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign about 80% of the labelled flights to 'train' and the rest to 'test', without a split key."""
    return assign_split(load(spark, data_dir, "labelled_flights"))


def sampled_carrier_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's flight count and late rate from a 10% sample, with a standard error."""
    return estimates.estimate_carrier_stats(
        load(spark, data_dir, "flights"), load(spark, data_dir, "carriers")
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airport's p50, p90 and p99 arrival delay, since the mean hides the tail of the distribution."""
    return estimates.delay_percentiles(load_clean(spark, data_dir))


def approx_distinct_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's distinct aircraft and route counts, per year and overall."""
    return estimates.distinct_traffic(load(spark, data_dir, "flights"))


def approx_busiest_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 10 tail numbers by flight count, per year and overall. This also reveals placeholder values."""
    return estimates.busiest_aircraft(load(spark, data_dir, "flights"))
