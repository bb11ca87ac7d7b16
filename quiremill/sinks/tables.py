"""File-based output tables that stay consistent when a job is interrupted or rerun.

Each write goes to a new subdirectory and is committed once Spark creates its `_SUCCESS` marker. Writes are
therefore atomic for readers, files are never overwritten or deleted, and no atomic rename is required.
For idempotency, a write with the same batch name as a recent commit is skipped. Each table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quiremill import files
from quiremill.operators.joins import filter_by_keys

_IO_OPTIONS = {
    "lineSep": "\n",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}


class Commit(NamedTuple):
    path: str
    number: int
    whole: bool
    """Whether this commit is a full snapshot, which supersedes all earlier commits."""
    batch: str
    mark: int
    """A writer-defined high-water mark that never decreases across commits, such as the latest timestamp."""


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(F.inline(F.array(F.lit(None).cast(_to_struct_type(schema)))))
        .limit(0)
    )


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


class Table:
    """A table that supports append and replace. If no schema is declared, it is taken from the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        format: str = "parquet",
    ):
        self.spark = spark
        self.path = str(path)
        self.format = format
        self.schema = _to_struct_type(schema) if schema else None

    def _newest_first(self) -> Iterator[Commit]:
        for marker in files.list_newest_first(self.spark, self.path, "[0-9]*/_SUCCESS"):
            commit_dir = marker.removesuffix("/_SUCCESS")
            version, commit_type, batch, *mark, _ = commit_dir.rsplit("/", 1)[1].split(
                "."
            )
            yield Commit(
                commit_dir, int(version), commit_type == "whole", batch, int(*mark)
            )

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return list(self._newest_first())[::-1]

    def latest(self) -> Commit | None:
        return next(self._newest_first(), None)

    def _recent(self) -> list[Commit]:
        return list(islice(self._newest_first(), files.SHELF_ENTRIES))

    def _current(self) -> list[Commit]:
        """Return the commits that make up the current table version, oldest first."""
        active_commits = []
        for commit in self._newest_first():
            active_commits.append(commit)
            if commit.whole:
                break
        return active_commits[::-1]

    def has(self, batch: str) -> bool:
        return any(commit.batch == batch for commit in self._recent())

    def read(self, without_batch: str | None = None) -> DataFrame:
        return self._load(
            [commit for commit in self._current() if commit.batch != without_batch]
        )

    def read_from(self, mark: int) -> DataFrame:
        """Return a superset of the rows appended with a high-water mark >= `mark`, without listing older directories."""
        return self._load(
            list(takewhile(lambda commit: commit.mark >= mark, self._newest_first()))
        )

    def append(self, df: DataFrame, batch: str = "", mark: int = 0) -> DataFrame:
        """Append `df` unless this batch is already committed, and return the stored batch."""
        return self._write(df, batch, whole=False, mark=mark)

    def append_new(
        self, df: DataFrame, key: str | list[str], batch: str = ""
    ) -> DataFrame:
        """Append the rows whose key is not yet in the table, and return them as stored.

        Keys from older commits are periodically compacted into an index to limit the number of directories read.
        """
        self.schema = self.schema or df.schema
        key_index = Table(self.spark, f"{self.path}/keys", df.select(key).schema)
        first_unindexed_version = (
            index_commit.mark if (index_commit := key_index.latest()) else 0
        )
        unindexed = list(
            takewhile(
                lambda commit: commit.number >= first_unindexed_version,
                self._newest_first(),
            )
        )
        existing_keys = key_index.read().union(self._load(unindexed).select(key))
        if len(unindexed) >= files.SHELF_ENTRIES:
            existing_keys = key_index._write(
                existing_keys, "", whole=True, mark=unindexed[0].number + 1
            )
        return self.append(df.join(existing_keys, key, "left_anti"), batch)

    def replace(
        self, df: DataFrame, batch: str = "", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with `df` and return the stored rows."""
        return self._write(df, batch, whole=True, partition_by=partition_by)

    def _load(
        self, commits: list[Commit], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        if not commits:
            if schema is None:
                raise FileNotFoundError(f"Nothing has been written to {self.path}.")
            return empty_dataframe(self.spark, schema)
        df = self.spark.read.load(
            [commit.path for commit in commits], self.format, schema, **_IO_OPTIONS
        )
        return df.select(*schema.names) if schema else df

    def _write(
        self,
        df: DataFrame,
        batch: str,
        whole: bool,
        partition_by: Sequence[str] = (),
        extra: Sequence[str] = (),
        mark: int = 0,
    ) -> DataFrame:
        if "." in batch or "/" in batch:
            raise ValueError(f"A batch name can't hold a dot or a slash: {batch!r}")
        self.schema = self.schema or df.schema
        df = df.select(*self.schema.names, *extra)
        recent = self._recent()
        batch_commits = [commit for commit in recent if batch and commit.batch == batch]
        if not batch_commits:
            version, mark = (
                (recent[0].number + 1, max(mark, recent[0].mark))
                if recent
                else (0, mark)
            )
            dir_name = f"{version:010d}.{'whole' if whole else 'part'}.{batch}.{mark}.{uuid.uuid4().hex[:12]}"
            commit_dir = f"{files.bucket_path(self.path, version)}/{dir_name}"
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.save(
                commit_dir,
                self.format,
                partitionBy=list(partition_by) or None,
                **_IO_OPTIONS,
            )
            batch_commits = [Commit(commit_dir, version, whole, batch, mark)]
        return self._load(batch_commits, df.schema)


class KeyedTable(Table):
    """A table with one row per key that supports upserts. Reads return `initial` until the first write.

    Small tables are rewritten on every upsert (copy-on-write). Large tables append only the changed rows
    (merge-on-read) and are compacted once `max_parts` delta commits have accumulated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        initial: DataFrame | None = None,
        small_bytes: int = 4 * 1024 * 1024,
        max_parts: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.initial = initial
        self.small_bytes = small_bytes
        self.max_parts = max_parts

    def read(self) -> DataFrame:
        base, deltas = self._layers(self._current())
        if not deltas:
            return base
        # Only the deltas are shuffled; the base snapshot is just filtered by their keys.
        latest_changes = self._newest(deltas)
        unchanged = base.join(latest_changes, self.key, "left_anti").select(
            *self.schema.names
        )
        return unchanged.unionByName(
            latest_changes.filter(~F.col("deleted")).drop("deleted")
        )

    def read_for(self, df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching the keys in `df`, so joining a small `df` won't shuffle a large table."""
        is_large = self._is_large(self._current())
        return (
            filter_by_keys(self.read(), df.select(self.key))
            if is_large
            else self.read()
        )

    def upsert(self, df: DataFrame, batch: str = "") -> None:
        """Upsert `df`, which must have at most one row per key. Keys whose optional `deleted` flag is true are removed."""
        if "deleted" not in df.columns:
            df = df.withColumn("deleted", F.lit(False))
        active_commits = self._current()
        if self._is_large(active_commits) and len(active_commits) <= self.max_parts:
            self._write(df, batch, whole=False, extra=["deleted"])
            return
        if active_commits or self.initial is not None:
            base, deltas = self._layers(active_commits)
            df = self._newest([base.withColumn("deleted", F.lit(False)), *deltas, df])
        self.replace(df.filter(~F.col("deleted")), batch)

    def _is_large(self, commits: list[Commit]) -> bool:
        return (
            bool(commits)
            and files.size_bytes(self.spark, commits[0].path) > self.small_bytes
        )

    def _layers(self, commits: list[Commit]) -> tuple[DataFrame, list[DataFrame]]:
        if not commits and self.initial is not None:
            return self.initial.select(*self.schema.names), []
        delta_schema = StructType(list(self.schema)).add("deleted", "boolean")
        return self._load(commits[:1]), [
            self._load([commit], delta_schema) for commit in commits[1:]
        ]

    def _newest(self, layers: list[DataFrame]) -> DataFrame:
        with_age = [
            df.select(*self.schema.names, "deleted", F.lit(-i).alias("_age"))
            for i, df in enumerate(layers)
        ]
        rank = F.row_number().over(Window.partitionBy(*self.key).orderBy("_age"))
        return (
            reduce(DataFrame.union, with_age)
            .withColumn("_age", rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )
