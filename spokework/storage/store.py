"""Parquet tables with atomic commits.

A transaction writes its tables to its own directories and then creates one empty commit marker.
Readers open only directories that have a marker, so a failed job exposes no partial writes and is
safe to retry. Files are immutable. A store supports one writer at a time. Markers are grouped into
pages, so finding the latest commit stays fast as the commit log grows.

    <root>/<table>/commit=<number>-<label>-<random>/part-*.parquet
    <root>/_commits/<page>/<number>-<label>-<random>
"""

from __future__ import annotations

import re
import uuid
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokework.schemas import TEXT, record
from spokework.storage import files

# Partition column identifying the commit that wrote a row. Its values sort in commit order.
COMMIT = "commit"
_MARKERS = "_commits"
_MARKERS_PER_PAGE = 128


@dataclass(frozen=True)
class Commit:
    """A commit log entry. The label identifies what was applied, so a retry can skip it."""

    number: int
    label: str
    token: str

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.label}-{self.token}"

    @classmethod
    def parse(cls, name: str) -> Commit:
        number, label, token = name.split("-")
        return cls(int(number), label, token)


class Store:
    """A directory of tables that share a commit log.

    When new commits supersede old ones, `keep` is the number of recent commits to retain for
    readers. An instance expires only the commits it wrote itself and never deletes any others.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        self.spark = spark
        self.root = str(root)
        self._keep = keep
        self._own: deque[Change] = deque()
        self._last_page: int | None = None

    def newest_first(self) -> Iterator[Commit]:
        """Yield commits from newest to oldest, listing marker pages lazily."""
        if self._last_page is None:
            pages = files.list_names(self.spark, files.join(self.root, _MARKERS))
            self._last_page = max(map(int, pages), default=0)
        page_commits = self._page(self._last_page)
        while page_commits and (page_commits[-1].number + 1) % _MARKERS_PER_PAGE == 0:
            self._last_page += 1
            page_commits = self._page(self._last_page)
        yield from reversed(page_commits)
        for page in reversed(range(self._last_page)):
            yield from reversed(self._page(page))

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return list(self.newest_first())[::-1]

    def latest(self) -> Commit | None:
        """Return the latest commit, if any."""
        return next(self.newest_first(), None)

    def find(self, label: str) -> Commit | None:
        """Return the latest commit with the given label, if any."""
        return next(
            (commit for commit in self.newest_first() if commit.label == label), None
        )

    def begin(self, label: str) -> Change:
        """Begin a transaction. Its writes are not visible until it is committed."""
        if not re.fullmatch(r"\w+", label):
            raise ValueError(
                f"a label consists of letters, digits and underscores: {label!r}"
            )
        return Change(self, Commit(self.next_number(), label, uuid.uuid4().hex[:12]))

    def next_number(self) -> int:
        """Return the next commit number, starting at 1."""
        latest = self.latest()
        return latest.number + 1 if latest else 1

    @contextmanager
    def transaction(self, label: str) -> Iterator[Change]:
        """Open a transaction and commit it if the block exits without an exception."""
        change = self.begin(label)
        yield change
        change.commit()

    def folder(self, table: str, commit: Commit) -> str:
        """Return the partition directory of `table` for the given commit."""
        return files.join(self.root, table, f"{COMMIT}={commit.name}")

    def read(
        self, table: str, schema: StructType, commits: Sequence[Commit] | None = None
    ) -> DataFrame:
        """Read the rows written by `commits` (all by default), including the `commit` column."""
        selected_commits = self.commits() if commits is None else commits
        schema = record(schema, **{COMMIT: TEXT})
        if not selected_commits:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", files.join(self.root, table)
        )
        return reader.parquet(
            *[self.folder(table, commit) for commit in selected_commits]
        ).select(*schema.names)

    def read_latest(self, table: str, schema: StructType) -> DataFrame:
        """Read the latest snapshot of a table that every commit writes in full."""
        return self.read(table, schema, list(islice(self.newest_first(), 1))).drop(
            COMMIT
        )

    def read_saved(self, table: str, label: str) -> DataFrame:
        """Read a table from the latest commit with `label`, using its stored schema."""
        commit = self.find(label)
        if commit is None:
            raise FileNotFoundError(f"{self.root} holds no finished {label!r}")
        return self.spark.read.parquet(self.folder(table, commit))

    def publish(self, change: Change) -> None:
        """Commit a transaction, then expire this instance's oldest commit if `keep` is exceeded."""
        if self.next_number() != change.pending.number:
            raise RuntimeError(
                f"another writer changed {self.root}; run this change again"
            )
        files.create_marker(self.spark, self._marker(change.pending))
        if self._keep:
            self._own.append(change)
            if len(self._own) > self._keep:
                expired = self._own.popleft()
                for path in (self._marker(expired.pending), *expired.folders):
                    files.delete_path(self.spark, path)

    def _marker(self, commit: Commit) -> str:
        return files.join(
            self.root, _MARKERS, str(commit.number // _MARKERS_PER_PAGE), commit.name
        )

    def _page(self, page: int) -> list[Commit]:
        names = files.list_names(self.spark, files.join(self.root, _MARKERS, str(page)))
        return [Commit.parse(name) for name in names]


@dataclass(frozen=True)
class Change:
    """A transaction that writes atomically to one or more tables in a store."""

    store: Store
    pending: Commit
    folders: list[str] = field(default_factory=list)

    def write(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Stage `rows` in a table and return a DataFrame that reads back only those rows."""
        folder = self.store.folder(table, self.pending)
        rows.write.partitionBy(*partition_by).parquet(folder)
        self.folders.append(folder)
        return (
            self.store.spark.read.schema(rows.schema)
            .parquet(folder)
            .select(*rows.columns)
        )

    def commit(self) -> None:
        """Commit all staged writes."""
        self.store.publish(self)
