"""Tables with atomic commits, on any file system that Spark can write to.

Each write goes to a new numbered directory and is committed once its marker file exists. An
interrupted job therefore leaves the last committed version readable, and a table can be
overwritten from its own contents. Nothing is ever deleted: ``superseded`` lists the directories
that are safe to expire.
"""

import json
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.operators.relational import get_latest_records
from riskloom.sources import files

COMMIT_MARKER = "_schema.json"
_TAG_PATTERN = re.compile(r"[\w-]*")
_FOLDER_PATTERN = re.compile(r"(\d+)-(full|part)(?:-([\w-]+))?")


class _Commit(NamedTuple):
    number: int
    kind: str
    tag: str | None
    folder: str


def mark_complete(df: DataFrame, directory: str) -> None:
    """Commit a fully written directory by adding a marker file that holds the schema of ``df``."""
    files.write_text(df.sparkSession, f"{directory}/{COMMIT_MARKER}", df.schema.json())


def read_committed_schema(spark: SparkSession, directory: str) -> StructType:
    """Read the schema recorded by ``mark_complete``."""
    return StructType.fromJson(
        json.loads(files.read_text(spark, f"{directory}/{COMMIT_MARKER}"))
    )


class Table:
    """A Parquet table made up of the last committed ``replace`` and all later committed appends."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._completed())

    def has(self, tag: str) -> bool:
        """Return whether a commit with this tag exists."""
        return any(commit.tag == tag for commit in self._completed())

    def folders(self) -> list[str]:
        """Return the directories that make up the current snapshot."""
        return [commit.folder for commit in self._current()]

    def superseded(self) -> list[str]:
        """Return the directories of previous versions, which new readers will not open."""
        commits = self._completed()
        return [commit.folder for commit in commits[: _find_last_full_commit(commits)]]

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        directories = self.folders()
        if not directories:
            raise FileNotFoundError(f"no complete table at {self.path}")
        schema = read_committed_schema(self.spark, directories[-1])
        df = self.spark.read.schema(schema).parquet(*directories)
        return df if df.columns == schema.names else df.select(*schema.names)

    def replace(
        self, df: DataFrame, tag: str | None = None, partition_by: Sequence[str] = ()
    ) -> "Table":
        """Overwrite the table with ``df``, skipping the write if ``tag`` is already committed."""
        return (
            self
            if tag and self.has(tag)
            else self._write(df, "full", tag, partition_by)
        )

    def append(self, df: DataFrame, tag: str | None = None) -> "Table":
        """Append ``df``, skipping the write if ``tag`` is already committed."""
        return self if tag and self.has(tag) else self._write(df, "part", tag)

    def ensure(self, tag: str, build_fn: Callable[[], DataFrame]) -> bool:
        """Overwrite with ``build_fn()`` unless already at ``tag``; return True if up to date."""
        is_current = [commit.tag for commit in self._current()] == [tag]
        if not is_current:
            self._write(build_fn(), "full", tag)
        return is_current

    def _write(
        self,
        df: DataFrame,
        kind: str,
        tag: str | None,
        partition_by: Sequence[str] = (),
    ) -> "Table":
        if not _TAG_PATTERN.fullmatch(tag or ""):
            raise ValueError(
                f"a tag may hold only letters, digits, '_' and '-': {tag!r}"
            )
        attempted_writes = self._writes(files.glob_paths(self.spark, f"{self.path}/*"))
        version = attempted_writes[-1].number + 1 if attempted_writes else 1
        directory = f"{self.path}/{version:06d}-{kind}" + (f"-{tag}" if tag else "")
        df.write.partitionBy(*partition_by).parquet(directory)
        mark_complete(df, directory)
        return self

    def _writes(self, directories: list[str]) -> list[_Commit]:
        matches = (
            _FOLDER_PATTERN.fullmatch(directory.rpartition("/")[2])
            for directory in directories
        )
        return sorted(
            _Commit(int(match[1]), match[2], match[3], f"{self.path}/{match[0]}")
            for match in matches
            if match
        )

    def _completed(self) -> list[_Commit]:
        markers = files.glob_paths(self.spark, f"{self.path}/*/{COMMIT_MARKER}")
        return self._writes([marker.rpartition("/")[0] for marker in markers])

    def _current(self) -> list[_Commit]:
        commits = self._completed()
        return commits[_find_last_full_commit(commits) :]


def _find_last_full_commit(commits: list[_Commit]) -> int:
    return max(
        (index for index, commit in enumerate(commits) if commit.kind == "full"),
        default=0,
    )


class KeyedTable(Table):
    """A merge-on-read table that keeps the latest row per key, ordered by ``newest_by``.

    An upsert only appends its own rows and readers deduplicate by key, so write cost scales with
    the batch rather than the table. The table is compacted after ``compact_after`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        newest_by: Sequence[str],
        compact_after: int = 16,
    ):
        super().__init__(spark, path)
        self.key = key
        self.newest_by = newest_by
        self.compact_after = compact_after

    def history(self) -> DataFrame:
        """Read all stored rows, including those superseded since the last compaction."""
        return super().read()

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        return (
            self.history() if len(self.folders()) == 1 else self.resolve(self.history())
        )

    def resolve(self, history_df: DataFrame) -> DataFrame:
        """Deduplicate the stored rows, keeping the latest for each key."""
        return get_latest_records(history_df, self.key, self.newest_by)

    def upsert(self, df: DataFrame, tag: str | None = None) -> "KeyedTable":
        """Upsert a batch, which must have at most one row per key."""
        self.append(df, tag)
        if len(self.folders()) > self.compact_after:
            self.replace(self.read())
        return self
