"""Flight-delay reports, data quality checks and late-arrival models on Apache Spark."""

__version__ = "0.2.0"
