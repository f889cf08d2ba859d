"""A versioned, merge-on-read Parquet table with atomic upserts and deletes.

Each commit writes only the changed rows to a new folder, then appends a journal entry listing the
folders in the new version. Readers resolve versions through the journal, so a job that fails
mid-commit leaves the previous version intact. Files are never overwritten or deleted, and earlier
versions remain readable.
"""

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct
from pyspark.sql.types import StructType

from tarmac import files
from tarmac.operators.ranking import latest_per_key
from tarmac.sources.journal import Journal
from tarmac.workspace import cached

DELETED = "deleted"
_VERSION = "_version"
_FOLDER_PREFIX = "rows-"

# Zone values are taken modulo _ZONES, which caps the partitions each commit writes and lists in the journal.
_ZONE, _ZONES = "zone", 1_024

# Compact changes into the base once they reach this fraction of its size. This keeps the amortised
# rewrite cost proportional to the data committed, regardless of table size.
_COMPACTION_RATIO = 0.5
_MAX_CHANGE_FOLDERS = 32


class KeyedTable:
    """A table with one row per key and versions numbered from 0. Key matching is null-safe.

    Only one writer is supported at a time. Streaming writers pass the batch id as the version and
    check `has` first, which makes batch replays idempotent.

    `zone` is an integer partition expression whose value must never change for a given key.
    Lookups use it for partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        zone: Column | None = None,
    ):
        self.path = str(path)
        self.keys = list(keys)
        self._spark = spark
        self._zone = (
            None
            if zone is None
            else coalesce(pmod(zone, lit(_ZONES)), lit(0)).alias(_ZONE)
        )
        self._journal = Journal(spark, files.join(self.path, "_journal"))

    def latest_version(self) -> int | None:
        return self._journal.last_number()

    def has(self, version: int) -> bool:
        return self._journal.has(version)

    def read(
        self, version: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read a version, by default the latest. If `near` is given, scan only the partitions its rows map to."""
        return _drop_tombstones(self._resolve(self._entry(version, near)))

    def find(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows whose key appears in `keys_df`, including tombstones flagged as `deleted`.

        The table is filtered before versions are resolved, so only matching rows are deduplicated.
        """
        entry = self._entry(version, near=keys_df)
        stored = self._scan(entry, [entry["base"], *entry["changes"]])
        matches = self._match(stored, keys_df, "left_semi")
        return (self._newest(matches) if entry["changes"] else matches).drop(_VERSION)

    def written(self, version: int) -> DataFrame:
        """Return the rows committed in this version, including tombstones flagged as `deleted`."""
        entry = self._entry(version)
        return self._scan(entry, entry["changes"][-1:] or [entry["base"]]).drop(
            _VERSION
        )

    def difference(self, version: int) -> DataFrame:
        """Return an upsert's changelog: new rows with `sign` 1, replaced or deleted rows with `sign` -1."""
        written = self.written(version)
        additions = _drop_tombstones(written).withColumn("sign", lit(1))
        if version == 0:
            return additions
        retractions = _drop_tombstones(self.find(written, version - 1))
        return additions.unionByName(retractions.withColumn("sign", lit(-1)))

    def replace(self, df: DataFrame, version: int | None = None) -> int:
        """Commit a version that replaces the table's contents with `df`."""
        version = self._journal.next_number() if version is None else version
        df = _add_version_metadata(df, version)
        entry = {
            "schema": df.schema.jsonValue(),
            "base": self._write(df),
            "changes": [],
        }
        self._journal.add(version, entry)
        return version

    def upsert(self, changes: DataFrame, version: int | None = None) -> int:
        """Upsert `changes`, which must have at most one row per key. A row with `deleted` true deletes its key."""
        version = self._journal.next_number() if version is None else version
        if version == 0:
            return self.replace(changes, version)
        entry = self._compacted(self._entry(version - 1))
        columns = StructType.fromJson(entry["schema"]).names
        segment = self._write(_add_version_metadata(changes, version).select(*columns))
        self._journal.add(version, {**entry, "changes": [*entry["changes"], segment]})
        return version

    def replace_keys(
        self, keys_df: DataFrame, df: DataFrame, version: int | None = None
    ) -> int:
        """Replace the rows whose key appears in `keys_df` with `df`, committing only the differences."""
        version = self._journal.next_number() if version is None else version
        if version == 0:
            return self.replace(df, version)
        values = struct(*[name for name in df.columns if name not in self.keys])
        stored = _drop_tombstones(self.find(keys_df, version - 1)).select(
            *self.keys, values.alias("old")
        )
        combined = stored.unionByName(
            df.select(*self.keys, values.alias("new")), allowMissingColumns=True
        )
        paired = combined.groupBy(*self.keys).agg(
            F.max("old").alias("old"), F.max("new").alias("new")
        )
        changes = paired.filter(~col("old").eqNullSafe(col("new")))
        return self.upsert(
            changes.select(*self.keys, "new.*", col("new").isNull().alias(DELETED)),
            version,
        )

    def compact(self) -> int:
        """Compact all changes into the base as a new version, so that reads need no merge.

        Recommended after a large upsert. It consumes a version number, so do not use it on a streaming sink.
        """
        version = self._journal.next_number()
        self._journal.add(version, self._rewritten(self._entry(version - 1)))
        return version

    def unused_folders(self, min_version: int) -> list[str]:
        """List the data folders not referenced by `min_version` or any later version, for a retention job.

        Do not call this during a commit. A stream needs the version before its latest to recover.
        """
        entries = map(self._entry, range(min_version, self._journal.next_number()))
        referenced = {
            segment["folder"]
            for entry in entries
            for segment in (entry["base"], *entry["changes"])
        }
        folders = [
            name
            for name in files.list_names(self._spark, self.path)
            if name.startswith(_FOLDER_PREFIX)
        ]
        return [
            files.join(self.path, name)
            for name in sorted(folders)
            if name not in referenced
        ]

    def _entry(self, version: int | None, near: DataFrame | None = None) -> dict:
        resolved_version = self.latest_version() if version is None else version
        if resolved_version is None or not self.has(resolved_version):
            version_label = (
                "committed version" if version is None else f"version {version}"
            )
            raise FileNotFoundError(f"the table at {self.path} has no {version_label}")
        entry = self._journal.read(resolved_version)
        if near is not None and self._zone is not None:
            entry["wanted"] = {
                f"{_ZONE}={zone}"
                for (zone,) in near.select(self._zone).distinct().collect()
            }
        return entry

    def _compacted(self, entry: dict) -> dict:
        sizes = [segment["bytes"] for segment in entry["changes"]]
        if sum(sizes) >= _COMPACTION_RATIO * entry["base"]["bytes"]:
            return self._rewritten(entry)
        if len(sizes) < _MAX_CHANGE_FOLDERS:
            return entry
        # Merge recent change folders, skipping older ones that are larger than all later ones combined.
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        merged = self._write(self._newest(self._scan(entry, entry["changes"][start:])))
        return {**entry, "changes": [*entry["changes"][:start], merged]}

    def _rewritten(self, entry: dict) -> dict:
        return {**entry, "base": self._write(self._resolve(entry)), "changes": []}

    def _resolve(self, entry: dict) -> DataFrame:
        base = self._scan(entry, [entry["base"]])
        if not entry["changes"]:
            return base
        changes = self._scan(entry, entry["changes"])
        latest_changes = self._newest(changes) if len(entry["changes"]) > 1 else changes
        return self._match(base, changes, "left_anti").unionByName(latest_changes)

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, [_VERSION])

    def _match(self, df: DataFrame, other: DataFrame, how: str) -> DataFrame:
        other_keys = other.select(
            *[col(key).alias(f"_other_{key}") for key in self.keys]
        )
        join_condition = reduce(
            and_, [col(key).eqNullSafe(col(f"_other_{key}")) for key in self.keys]
        )
        return df.join(other_keys, join_condition, how)

    def _scan(self, entry: dict, segments: Sequence[dict]) -> DataFrame:
        folders = [
            files.join(self.path, segment["folder"], partition)
            for segment in segments
            for partition in segment.get("zones", [""])
            if not partition or partition in entry.get("wanted", [partition])
        ]
        return self._spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            *folders
        )

    def _write(self, df: DataFrame) -> dict:
        folder = _FOLDER_PREFIX + uuid.uuid4().hex
        path = files.join(self.path, folder)
        if self._zone is None:
            df.write.parquet(path)
            return {"folder": folder, "bytes": files.size_in_bytes(self._spark, path)}
        # Range partitioning writes few files per zone but splits large zones. Its sampling adds a read, so cache.
        with cached(df.select("*", self._zone)) as cached_df:
            cached_df.repartitionByRange(_ZONE, *self.keys).write.partitionBy(
                _ZONE
            ).parquet(path)
        partitions = sorted(
            name
            for name in files.list_names(self._spark, path)
            if name.startswith(_ZONE)
        )
        return {
            "folder": folder,
            "bytes": files.size_in_bytes(self._spark, path),
            "zones": partitions,
        }


def _add_version_metadata(df: DataFrame, version: int) -> DataFrame:
    is_deleted = col(DELETED).eqNullSafe(True) if DELETED in df.columns else lit(False)
    return df.withColumns({DELETED: is_deleted, _VERSION: lit(version).cast("bigint")})


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~col(DELETED)).drop(DELETED, _VERSION)
