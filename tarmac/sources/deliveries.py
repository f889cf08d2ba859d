"""Read delivered text files into a table of numbered lines for auditing and loading."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from tarmac.operators.lookup import Lookup
from tarmac.operators.ranking import running_totals
from tarmac.workspace import materialise


def read_delivery_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the files at `path` as `line_id`, `file_name`, `line_no` and `line`.

    Large files are read in parallel blocks. Lines are numbered within each block on read, and
    only the per-block line counts are sorted, which avoids shuffling the lines.
    """
    block_keys = ["file_path", "block_start"]
    lines = materialise(
        spark.read.text(path).select(
            col("_metadata.file_path"),
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line"),
        )
    )
    blocks, _ = running_totals(
        lines.groupBy(*block_keys).agg(
            count("*").alias("lines"), F.min("position").alias("first_position")
        ),
        order=[col(name) for name in block_keys],
        totals={"last_id": col("lines")},
    )
    lines_before_block = col("last_id") - col("lines")
    offsets = blocks.select(
        *block_keys,
        # Spark returns the path as a URI, where "+" is literal. Escape it so it is not decoded as a space.
        url_decode(replace("file_path", lit("+"), lit("%2B"))).alias("decoded_path"),
        (lines_before_block + 1 - col("first_position")).alias("id_offset"),
        F.min(lines_before_block)
        .over(Window.partitionBy("file_path"))
        .alias("lines_before_file"),
    )
    line_id = col("position") + col("id_offset")
    return (
        Lookup.measured(offsets)
        .attach(lines, block_keys)
        .select(
            line_id.alias("line_id"),
            col("decoded_path").alias("file_name"),
            (line_id - col("lines_before_file")).alias("line_no"),
            "line",
        )
    )
