"""Readers and writers for tables, files and reports on any Spark-supported file system."""
