"""A commit log that records completed work as numbered JSON entries in a folder."""

import re
from typing import Any

from pyspark.sql import SparkSession

from tarmac import files

_ENTRY_NAME = re.compile(r"(\d+)\.json")


class Journal:
    """Append-only log of immutable entries. Writes are atomic, so a crash cannot leave a partial entry."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder

    def last_number(self) -> int | None:
        matches = map(_ENTRY_NAME.fullmatch, files.list_names(self._spark, self.folder))
        return max((int(match[1]) for match in matches if match), default=None)

    def next_number(self) -> int:
        last = self.last_number()
        return 0 if last is None else last + 1

    def has(self, number: int) -> bool:
        return files.exists(self._spark, self._path(number))

    def read(self, number: int) -> Any:
        return files.read_json(self._spark, self._path(number))

    def add(self, number: int, entry: Any) -> None:
        files.write_json_atomic(self._spark, self._path(number), entry)

    def _path(self, number: int) -> str:
        return files.join(self.folder, f"{number:012d}.json")
