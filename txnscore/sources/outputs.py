"""Versioned output folders with atomic multi-table commits.

Spark's overwrite deletes the old table before the new one exists, and it can't update two tables
atomically. Here each write goes to a new ``edition-...`` version folder and becomes visible only
once its commit marker exists in ``_committed``, so a failed job leaves the previous output intact.

After each commit, the text file ``_current`` lists the active versions, one per line, for readers
that don't use this library. A folder supports one writer at a time. A writer cleans up only the
versions and markers it both created and superseded; those from earlier runs are never deleted.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from txnscore.plans.concurrency import run_concurrently
from txnscore.sources.files import HadoopPath, NewFolder, NewMarker

EDITIONS_BEFORE_REWRITE = 8

# Idempotency key for a write: a name or a micro-batch ID. Batches arrive in order, so only the
# latest batch ID is stored.
Tag = str | int | None


class OutputVersion(NamedTuple):
    """The version number and path of a single write."""

    number: int
    path: str


class OutputFolder:
    """A snapshot of a job's output at construction time, plus writes made through this instance.

    ``editions`` lists the active versions, oldest first.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = HadoopPath(spark, path)
        self._state = {"editions": [], "names": [], "last_batch": -1}
        if markers := (self._root / "_committed").names():
            latest = max(markers, key=self._edition)
            self._state = json.loads((self._root / latest / "_state.json").read_text())
        self._own_folders: dict[str, NewFolder] = {}
        self._own_markers: list[NewMarker] = []

    @property
    def editions(self) -> list[OutputVersion]:
        return list(map(self._edition, self._state["editions"]))

    def has(self, tag: Tag) -> bool:
        """Return whether a write with this tag has already been committed."""
        if isinstance(tag, int):
            return tag <= self._state["last_batch"]
        return tag in self._state["names"]

    def superseded(self) -> list[OutputVersion]:
        """Return the versions that new readers don't need, which a retention policy may delete."""
        versions = (
            self._edition(name)
            for name in self._root.names()
            if name.startswith("edition-")
        )
        return sorted(
            {v for v in versions if v.number < self._next_number()} - set(self.editions)
        )

    def paths(self, table: str) -> list[str]:
        """Return the table's path in each active version."""
        if not self.editions:
            raise FileNotFoundError(f"Nothing has been written to {self._root}")
        return [f"{version.path}/{table}" for version in self.editions]

    def read(self, table: str) -> DataFrame:
        """Read a Parquet table from the active versions."""
        return self.spark.read.parquet(*self.paths(table))

    def replace(self, tables: Mapping[str, DataFrame], tag: Tag = None) -> None:
        """Replace the entire output with these Parquet tables."""
        self._write(tables, [], tag)

    def append(self, tables: Mapping[str, DataFrame], tag: Tag = None) -> None:
        """Append rows to these Parquet tables."""
        self._write(tables, self._state["editions"], tag)

    def append_compacting(
        self, tables: Mapping[str, DataFrame], tag: Tag = None
    ) -> None:
        """Append with tiered compaction, for continuous small writes to all of the folder's tables.

        Every eighth version compacts the previous seven, every 64th the previous 63, and so on.
        After a million writes, a read has at most 49 paths and no row was rewritten over six times.
        """
        next_number, span = self._next_number(), 1
        while next_number % (span * EDITIONS_BEFORE_REWRITE) == 0:
            span *= EDITIONS_BEFORE_REWRITE
        num_retained = sum(
            version.number <= next_number - span for version in self.editions
        )
        if num_retained < len(self.editions):
            to_compact = {
                name: self.spark.read.parquet(*self.paths(name)[num_retained:])
                for name in tables
            }
            tables = {
                n: to_compact[n].unionByName(df).hint("rebalance")
                for n, df in tables.items()
            }
        self._write(tables, self._state["editions"][:num_retained], tag)

    def new_edition(
        self, replaces: bool = True, tag: Tag = None
    ) -> AbstractContextManager[OutputVersion]:
        """Open a new version for writing in any format, and commit it if the block succeeds."""
        return self._edition_after([] if replaces else self._state["editions"], tag)

    def _write(
        self, tables: Mapping[str, DataFrame], kept: Sequence[str], tag: Tag
    ) -> None:
        with self._edition_after(kept, tag) as version:
            write_tables(tables, version.path)

    @contextmanager
    def _edition_after(self, kept: Sequence[str], tag: Tag) -> Iterator[OutputVersion]:
        name = f"edition-{self._next_number():06d}-{uuid4().hex[:8]}"
        previous_state = self._state
        folder = NewFolder(self.spark, self._root / name)
        yield self._edition(name)
        state = {
            "editions": [*kept, name],
            "names": (
                [*previous_state["names"], tag]
                if isinstance(tag, str)
                else previous_state["names"]
            ),
            "last_batch": tag if isinstance(tag, int) else previous_state["last_batch"],
        }
        (folder / "_state.json").write_text(json.dumps(state))
        self._own_markers.append(
            NewMarker(self.spark, self._root / "_committed" / name)
        )
        self._state = state
        (self._root / "_current").write_text(
            "".join(f"{n}\n" for n in state["editions"])
        )

        # Retain newly superseded versions until the next cleanup, as readers may still use them.
        if len(kept) < len(previous_state["editions"]):
            for stale_name in self._own_folders.keys() - previous_state["editions"]:
                self._own_folders.pop(stale_name).remove()
        if len(self._own_markers) > 2:
            self._own_markers.pop(0).remove()
        self._own_folders[name] = folder

    def _next_number(self) -> int:
        return self.editions[-1].number + 1 if self.editions else 1

    def _edition(self, name: str) -> OutputVersion:
        return OutputVersion(int(name.split("-")[1]), f"{self._root}/{name}")


class MergedTables:
    """Keyed merge-on-read tables that avoid a full rewrite on every update.

    ``merge_fns`` maps each table to a function that reduces it to one row per key. Deltas are
    appended and merged at read time, then periodically compacted into a single version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fns: Mapping[str, Callable[[DataFrame], DataFrame]],
    ):
        self.folder = OutputFolder(spark, path)
        self._merges = merge_fns

    def add(self, deltas: Mapping[str, DataFrame], tag: Tag) -> None:
        """Commit one delta per table, each with one row per key. A delta may widen column types."""
        num_versions = len(self.folder.editions)
        schema_matches = (
            self.folder.read(name).dtypes == df.dtypes for name, df in deltas.items()
        )
        if (
            not num_versions
            or num_versions < EDITIONS_BEFORE_REWRITE
            and all(schema_matches)
        ):
            self.folder.append(deltas, tag)
            return
        merged = {
            table: merge_fn(self.folder.read(table).unionByName(deltas[table]))
            for table, merge_fn in self._merges.items()
        }
        self.folder.replace(merged, tag)

    def read(self, table: str) -> DataFrame:
        """Read the table, merging any deltas into one row per key."""
        df = self.folder.read(table)
        return df if len(self.folder.editions) == 1 else self._merges[table](df)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write new Parquet tables concurrently, each to a subfolder named after the table."""
    if tables:
        spark = next(iter(tables.values())).sparkSession
        writes = (
            partial(df.write.parquet, f"{folder}/{name}") for name, df in tables.items()
        )
        run_concurrently(spark, writes)
