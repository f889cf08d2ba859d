"""Run one text operator over a whole table of a data folder, and store its result as Parquet."""

import argparse
import inspect

from pyspark.sql import SparkSession

from tarmac.llm import jobs
from tarmac.sources.tables import write_table


def main() -> None:
    parser = argparse.ArgumentParser(prog="tarmac.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs.JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        job_parser.add_argument(
            "--data",
            required=True,
            metavar="PATH",
            help="the folder of the input tables",
        )
        job_parser.add_argument(
            "--save", required=True, metavar="PATH", help="the Parquet table to write"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args()
    spark = SparkSession.builder.appName("tarmac-llm").getOrCreate()
    write_table(args.job(spark, args.data), args.save).show(truncate=40)


if __name__ == "__main__":
    main()
