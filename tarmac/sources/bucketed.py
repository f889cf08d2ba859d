"""Catalog tables bucketed by a join key, so that repeated joins on that key avoid a shuffle."""

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from tarmac import files
from tarmac.operators.fingerprint import quick_fingerprint

DATABASE = "tarmac"
BUCKET_BYTES = 256 << 20

# Spark's limit on the number of buckets.
_MAX_BUCKETS = 100_000


def get_or_create_bucketed_table(
    df: DataFrame, source_path: str, key: str, folder: str, database: str = DATABASE
) -> str:
    """Return the name of a catalog table holding `df` (read from `source_path`), bucketed and sorted by `key`.

    The table is written once, with a single shuffle, to a new subfolder of `folder`. Later calls reuse it, even from
    a new session with an empty catalog, as long as the source files and the schema are unchanged.
    Incomplete or stale copies are ignored but not deleted.
    """
    spark = df.sparkSession
    schema_ddl = df.schema.toDDL()
    cache_key = json.dumps(
        [_listing_digest(spark, source_path), schema_ddl, key, str(folder)]
    )
    name = f"by_{key}_{hashlib.sha256(cache_key.encode()).hexdigest()[:16]}"
    table = f"`{database}`.`{name}`"
    metadata_path = files.join(folder, f"{name}.json")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if not files.exists(spark, metadata_path):
        buckets_by_size = files.size_in_bytes(spark, source_path) // BUCKET_BYTES
        num_buckets = min(
            max(buckets_by_size, int(spark.conf.get("spark.sql.shuffle.partitions"))),
            _MAX_BUCKETS,
        )
        # Align partitions with buckets so that each bucket is written as a single file.
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        location = files.qualify_path(spark, files.join(folder, uuid.uuid4().hex))
        writer.saveAsTable(table, "parquet", "overwrite", path=location)
        files.write_json_atomic(
            spark, metadata_path, {"location": location, "buckets": num_buckets}
        )
    metadata = files.read_json(spark, metadata_path)
    location = metadata["location"].replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet "
        f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {metadata['buckets']} BUCKETS LOCATION '{location}'"
    )
    return table


def _listing_digest(spark: SparkSession, path: str) -> list:
    """Compute a digest of file paths, sizes and modification times without opening the files."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return list(
        quick_fingerprint(listing.select("path", "length", "modificationTime")).first()
    )
