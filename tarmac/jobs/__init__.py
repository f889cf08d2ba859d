"""Runnable batch jobs.

Each job takes a SparkSession and the folder of input tables, and returns its result. Jobs that
write output also take `out_dir`, which defaults to a new folder under the cluster's
`spark.checkpoint.dir`. Each `*_sql` module contains DuckDB reference queries for the matching
job module, which the tests use to verify the jobs' results.
"""
